"""Exact token counts for every prefix of a text, for SentencePiece byte-pair encoding (BPE) models.

Truncating a text changes the tokens before the cutoff, so a prefix's count cannot be derived from the full text's
tokens. However, a token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its
own text. So exactly one token ending at a position is compatible with the last token of the preceding prefix, and

    count[i] = count[i - len(last[i])] + 1.

Tokens never cross word boundaries, so the recurrence restarts at each word and its count deltas are cached per word.
"""

import re
from array import array
from functools import partial
from pathlib import Path

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lockstep.llm.corpus import get_document_texts
from lockstep.llm.tasks import BoundedCache, WorkerSingleton, Rows, map_partition_rows

# SentencePiece's space marker, which it also prepends to every text as a dummy prefix.
SPACE = "▁"
_WORD_START = re.compile(" (?<=[^ ].)")
_WORD_CACHE_CHARS = 8_000_000
_PAIR_CACHE_SIZE = 900_000


class PrefixCounter:
    """Counts the tokens of all prefixes of a text in one pass."""

    def __init__(self, model: bytes):
        self._library = tokenizer = SentencePieceProcessor(model_proto=model)
        self._tokens = {
            tokenizer.id_to_piece(token_id)
            for token_id in range(tokenizer.get_piece_size())
            if not (
                tokenizer.is_control(token_id)
                or tokenizer.is_unknown(token_id)
                or tokenizer.is_byte(token_id)
            )
        }
        self._beginnings = {
            token[:end] for token in self._tokens for end in range(len(token) + 1)
        }
        self._moves = BoundedCache(self._move, _PAIR_CACHE_SIZE)
        self._added = BoundedCache(self._ids_added, _PAIR_CACHE_SIZE)
        self._steps = BoundedCache(self._word_steps, _WORD_CACHE_CHARS)
        self._check_model()

    def counts(self, text: str) -> np.ndarray:
        """Return the token count of `text[:i]` for each i from 0 through `len(text)`."""
        words = _WORD_START.split(text.replace(SPACE, " "))
        counts = np.frombuffer(
            b"".join(map(self._steps.__getitem__, words)), np.int16
        ).cumsum(dtype=np.int32)
        counts[0] = 0
        return counts

    def _word_steps(self, word: str) -> bytes:
        """Return the token count deltas for a word's leading space and each of its characters."""
        transitions = self._moves
        added_id_counts = self._added
        state = ""
        last_tokens = [""]
        counts = [0]
        deltas = array("h")
        for character in SPACE + word.replace(" ", SPACE):
            state, candidates = transitions[state + character]
            for token, offset in candidates:
                if n_ids := added_id_counts[last_tokens[offset], token]:
                    break
            count = counts[offset] + n_ids
            deltas.append(count - counts[-1])
            counts.append(count)
            last_tokens.append(token)
        return deltas.tobytes()

    def _move(self, tail: str) -> tuple[str, list[tuple[str, int]]]:
        """Return the longest suffix of `tail` that is a token prefix, and the tokens ending `tail`, longest first."""
        suffixes = [tail[start:] for start in range(len(tail) + 1)]
        candidates = [
            (suffix, -len(suffix))
            for suffix in suffixes
            if len(suffix) == 1 or suffix in self._tokens
        ]
        return (
            next(suffix for suffix in suffixes if suffix in self._beginnings),
            candidates,
        )

    def _ids_added(self, pair: tuple[str, str]) -> int:
        """Return the number of ids the second token adds, or 0 if it cannot follow the first.

        An out-of-vocabulary character can add several ids through byte fallback.
        """
        # A newline never merges with other tokens, so it isolates the pair from the dummy prefix space.
        prefix_ids, left_ids, right_ids, pair_ids = (
            self._library.encode(f"\n{text}") for text in ("", *pair, "".join(pair))
        )
        added_ids = right_ids[len(prefix_ids) :]
        return (
            len(added_ids)
            if pair_ids == left_ids + added_ids
            and (len(added_ids) == 1 or len(pair[1]) == 1)
            else 0
        )

    def _check_model(self) -> None:
        probe = " Ａﬁ  e\u0301\t\n "
        preserves_text = self._library.normalize(probe) == SPACE + probe.replace(
            " ", SPACE
        )
        respects_word_boundaries = not any(
            SPACE in token.lstrip(SPACE) or "\n" in token for token in self._tokens
        )
        if not (
            preserves_text
            and respects_word_boundaries
            and self._library.is_byte(self._library.piece_to_id("<0x0A>"))
        ):
            raise ValueError(
                "the model must leave text unchanged, keep tokens within words and fall back on bytes"
            )


def _count_row_tokens(rows: Rows, counter: WorkerSingleton) -> Rows:
    get_prefix_counts = counter.get().counts
    return (
        (doc_id, n_bytes, get_prefix_counts(text)) for doc_id, n_bytes, text in rows
    )


def count_prefix_tokens(documents_df: DataFrame, model_path: str) -> DataFrame:
    """Return `doc_id, n_bytes, prefix_counts, n_tokens` for each document, excluding BOS and EOS tokens.

    `prefix_counts[i]` is the token count of the text's first i characters. Null text is treated as empty and has no
    tokens, and special token strings are treated as ordinary text. Long texts are not truncated. Null and duplicate
    ids are handled by `deduplicate_by_id`, other columns are ignored, and empty input returns no rows.
    """
    counter = WorkerSingleton(
        documents_df.sparkSession, partial(PrefixCounter, Path(model_path).read_bytes())
    )
    texts_df = get_document_texts(documents_df).selectExpr(
        "doc_id", "octet_length(text)", "text"
    )
    schema = "doc_id long, n_bytes long, prefix_counts array<int>"
    counts_df = map_partition_rows(
        texts_df, partial(_count_row_tokens, counter=counter), schema
    )
    return counts_df.withColumn(
        "n_tokens", F.element_at("prefix_counts", -1).cast("long")
    )


def tokens_after_truncation(
    n_chars: Column | int, prefix_counts: str = "prefix_counts"
) -> Column:
    """Return the token count after truncating the text to at most `n_chars` characters."""
    return F.get(
        prefix_counts,
        F.least(F.greatest(F.lit(n_chars), F.lit(0)), F.size(prefix_counts) - 1),
    )


def chars_within_budget(
    budget: Column | int, prefix_counts: str = "prefix_counts"
) -> Column:
    """Return the length of the longest prefix with at most `budget` tokens. A shorter prefix may have more tokens."""
    within_budget = F.transform(prefix_counts, lambda count: count <= F.lit(budget))
    position_from_end = F.when(
        F.element_at(prefix_counts, -1) <= F.lit(budget), 1
    ).otherwise(F.array_position(F.reverse(within_budget), True))
    return F.when(F.lit(budget) >= 0, F.size(prefix_counts) - position_from_end)
