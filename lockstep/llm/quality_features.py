"""Extract two feature views of a document, each a list of sparse feature indices.

The content view covers the text itself: discriminative terms, and word and character statistics. The metadata
view covers crawl-level properties of the page: its source, language, size, layout and compression ratio.
"""

import string
import zlib
from collections import Counter
from itertools import chain
from math import log2, sqrt

from xxhash import xxh3_64_intdigest

from lockstep.llm.tasks import BoundedCache

N_BINS = 32
_N_CONTENT_METRICS = 6
_N_PAGE_METRICS = 5
_N_TAG_BUCKETS = 1 << 14
N_METADATA_FEATURES = _N_PAGE_METRICS * N_BINS + _N_TAG_BUCKETS

# Terms are hashed into this many buckets, which bounds the model size for any input.
N_TERM_BUCKETS = 1 << 24
_STEM_BYTES = 4, 5, 6, 7
# For each threshold N, a term activates one feature if it occurs at least once per N words. This gives an isolated
# word less weight in a long text.
_RARITY_THRESHOLDS = 4000, 1000, 250
_CACHE_BYTES = 5_000_000
_PUNCTUATION = string.punctuation.encode()
_SYMBOLS = _PUNCTUATION.translate(None, b".,'-")
_UPPER = string.ascii_uppercase.encode()
_DIGITS = string.digits.encode()
_NORMALIZATION_TABLE = bytes.maketrans(
    _PUNCTUATION + _UPPER, b" " * len(_PUNCTUATION) + _UPPER.lower()
)


def tokenize_words(text: bytes) -> list[bytes]:
    """Split text into lowercase words without punctuation."""
    return text.translate(_NORMALIZATION_TABLE).split()


def hash_terms(distinct_words: set[bytes]) -> set[int]:
    """Hash words and their prefixes into term buckets. Prefixes act as stems, so inflected forms share features."""
    stems = {
        word[:n] + b"*" for word in distinct_words for n in _STEM_BYTES if n < len(word)
    }
    return {xxh3_64_intdigest(term) % N_TERM_BUCKETS for term in distinct_words | stems}


def _bin_metrics(metrics: list[float]) -> list[int]:
    return [
        index * N_BINS + min(max(int(value), 0), N_BINS - 1)
        for index, value in enumerate(metrics)
    ]


class ContentFeaturizer:
    """Content view feature extractor for a vocabulary of discriminative terms."""

    def __init__(self, vocabulary: list[int]):
        self._numbers = {term: index for index, term in enumerate(vocabulary)}
        self._telling = BoundedCache(self._numbers_of, _CACHE_BYTES)
        self.n_features = _N_CONTENT_METRICS * N_BINS + len(vocabulary) * len(
            _RARITY_THRESHOLDS
        )

    def _numbers_of(self, word: bytes) -> tuple[int, ...]:
        return tuple(
            self._numbers[term] for term in hash_terms({word}) if term in self._numbers
        )

    def features(self, text: bytes) -> list[int]:
        """Return the indices of the text's active features."""
        words = tokenize_words(text)

        def scaled_char_ratio(characters: bytes) -> float:
            return (
                8 * sqrt(1 - len(text.translate(None, characters)) / len(text))
                if text
                else 0
            )

        metrics = [
            scaled_char_ratio(_SYMBOLS),
            scaled_char_ratio(_UPPER),
            scaled_char_ratio(_DIGITS),
            scaled_char_ratio(b".,"),
            8 * len(set(words)) / max(len(words), 1),
            8 * sqrt(sum(map(bytes.__eq__, words, words[1:])) / max(len(words), 1)),
        ]
        term_counts = Counter(
            chain.from_iterable(filter(None, map(self._telling.__getitem__, words)))
        )
        return _bin_metrics(metrics) + [
            _N_CONTENT_METRICS * N_BINS + term_index * len(_RARITY_THRESHOLDS) + level
            for term_index, count in sorted(term_counts.items())
            for level, threshold in enumerate(_RARITY_THRESHOLDS)
            if count * threshold >= len(words)
        ]


def extract_metadata_features(
    text: bytes, source: str | None, lang: str | None
) -> list[int]:
    """Return the metadata view's feature indices. A null source or language is treated as its own category."""
    size = len(text) + 1
    n_lines = text.count(b"\n") + 1
    metrics = [
        log2(size),
        log2(n_lines),
        log2(size / n_lines),
        size / (text.count(b" ") + n_lines),
        3 * log2(size / len(zlib.compress(text, 1))) + 3,
    ]
    tag_buckets = (
        xxh3_64_intdigest(tag.encode()) % _N_TAG_BUCKETS
        for tag in (f"source {source!r}", f"lang {lang!r}")
    )
    return _bin_metrics(metrics) + sorted(
        {_N_PAGE_METRICS * N_BINS + bucket for bucket in tag_buckets}
    )
