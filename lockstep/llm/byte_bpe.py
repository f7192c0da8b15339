"""Tokenization and sentence boundary detection with a byte-level BPE tokenizer.

Token ids match those of the `tokenizers` library. `tiktoken` is several times faster and applies the same merges,
provided that ids follow merge order and every token encodes to itself; both conditions are validated. It is used for
texts that both libraries are guaranteed to pre-tokenize identically, with `tokenizers` as the fallback.
"""

import json
import re
import unicodedata

import numpy as np
from tiktoken import Encoding
from tokenizers import Tokenizer

# The byte-level pre-tokenizer regex, and the bytes that map to the character with the same code point.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_VISIBLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]

_NON_LATIN1_CHAR = re.compile("[^\x00-\xff]")
_SENTENCE_END = re.compile(r"""[.!?…]["'”’)\]]*$""")
# tiktoken's running time can be quadratic in word length.
_LONG_RUN_LENGTH = 1000


def _has_stable_unicode_class(character: str) -> bool:
    """Check that old and new Unicode versions agree on a character's class: letter, number, space or other."""
    old = unicodedata.ucd_3_2_0.category(character)
    new = unicodedata.category(character)
    return new != "Cn" and (old[0] == new[0] or not {old[0], new[0]} & set("LNZ"))


def _is_fast_path_safe(text: str) -> bool:
    chunks = (
        text[end - _LONG_RUN_LENGTH : end]
        for end in range(_LONG_RUN_LENGTH, len(text), _LONG_RUN_LENGTH)
    )
    return all(len(chunk.split(None, 1)) == 2 for chunk in chunks) and (
        text.isascii()
        or all(map(_has_stable_unicode_class, set(_NON_LATIN1_CHAR.findall(text))))
    )


class ByteBpe:
    """A byte-level BPE tokenizer loaded from its JSON definition."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        special = {token["content"]: token["id"] for token in config["added_tokens"]}
        vocabulary = {
            token: token_id
            for token, token_id in tokenizer.get_vocab().items()
            if token not in special
        }
        self._check(config, vocabulary)
        remapped_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
        byte_decoder = {256 + i: byte for i, byte in enumerate(remapped_bytes)}
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): token_id
            for token, token_id in vocabulary.items()
        }
        self._quick = Encoding(
            "byte_bpe",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special,
        )

        self._n_bytes = np.array(
            [
                *map(
                    len,
                    self._quick.decode_tokens_bytes(range(tokenizer.get_vocab_size())),
                )
            ]
        )
        texts = tokenizer.decode_batch(
            [[token_id] for token_id in range(tokenizer.get_vocab_size())]
        )
        self._closes = np.array([bool(_SENTENCE_END.search(text)) for text in texts])
        self._opens = np.array([text[:1].isspace() for text in texts])
        self._breaks_line = np.array([text.endswith("\n") for text in texts])

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids without adding special tokens."""
        if _is_fast_path_safe(text):
            return self._quick.encode_to_numpy(text, allowed_special="all")
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def decode(self, ids: list[int]) -> str:
        """Decode token ids to text."""
        return self._quick.decode(ids)

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Return each token's UTF-8 start offset, followed by the last token's end offset."""
        return np.concatenate([[0], self._n_bytes[ids].cumsum()])

    def sentence_ends(self, ids: np.ndarray) -> np.ndarray:
        """Return the token offsets just past each sentence or line end, excluding the end of the text."""
        return (
            np.flatnonzero(
                self._closes[ids[:-1]] & self._opens[ids[1:]]
                | self._breaks_line[ids[:-1]]
            )
            + 1
        )

    def _check(self, config: dict, vocabulary: dict[str, int]) -> None:
        pre_tokenizer = config["pre_tokenizer"] or {}
        tokenize = self._tokenizer.model.tokenize
        is_plain_byte_level = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer["use_regex"]
            and not pre_tokenizer["add_prefix_space"]
        )
        has_boundary_rules = any(
            token[rule]
            for token in config["added_tokens"]
            for rule in ("lstrip", "rstrip", "single_word")
        )
        if config["normalizer"] or has_boundary_rules or not is_plain_byte_level:
            raise ValueError(
                "the tokenizer must be byte-level and leave the text as it is"
            )
        merged_ids = [
            vocabulary["".join(pair).replace(" ", "")]
            for pair in config["model"]["merges"]
        ]
        if merged_ids != sorted(set(merged_ids)) or any(
            len(tokenize(token)) != 1 for token in vocabulary
        ):
            raise ValueError(
                "the tokenizer's ids must follow its merges, and every token must encode as itself"
            )
