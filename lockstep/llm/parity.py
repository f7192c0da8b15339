"""Parity sketches of shingle sets.

Each shingle flips one bit of its set's sketch. Shared shingles cancel out, so the Hamming distance between two sketches
is at most the size of the sets' symmetric difference. A sketch has more blocks than the largest symmetric difference
allowed between similar sets, so by the pigeonhole principle similar sets match on the remaining blocks.

Sets are grouped into size bands, which determine the block count. A pair is compared in the larger set's band.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import cache

import numpy as np

from lockstep.llm.hashing import NgramHasher, mix64

_MIN_BAND_SIZE = 8
_EXTRA_BLOCKS = 8


class ParityScheme:
    """Sketches for finding sets of `width`-word shingles whose Jaccard similarity is at least `threshold`."""

    def __init__(self, width: int, threshold: float):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word at least, and the threshold must lie in (0, 1]"
            )
        self._width = width
        self._hash_grams = NgramHasher(width)
        self._shared, self._whole = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the ASCII-lowercased `width`-word shingles. Shorter text has one shingle, and blank text has none."""
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(self._width, len(words)))))
        )

    def hashes(self, text: bytes) -> np.ndarray:
        """Return the sorted, deduplicated shingle hashes."""
        hashes = np.sort(self._hash_grams(text.lower().split()))
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def slack(self, size: int) -> int:
        """Return the maximum number of shingles by which a set of this size can differ from a similar set."""
        return size * (self._whole - self._shared) // self._shared

    def bands(self, size: int) -> list[int]:
        """Return the upper bounds of the set's own size band and of each higher band that could hold a similar set."""
        upper_bounds = [_MIN_BAND_SIZE]
        while upper_bounds[-1] < size + self.slack(size):
            upper_bounds.append(upper_bounds[-1] * 3 // 2)
        return [bound for bound in upper_bounds if bound >= size > 0]

    def sketch(self, hashes: np.ndarray, band: int) -> np.ndarray:
        """Build the sketch used for Hamming distances, with each block folded to 64 bits."""
        return self._xor_by_block(hashes, np.uint64(1) << (hashes & 63), band)

    def block_keys(self, hashes: np.ndarray, band: int) -> np.ndarray:
        """Return a join key for each block. Keys use full hashes because sparse 64-bit blocks would collide."""
        blocks = self._xor_by_block(hashes, hashes, band)
        return (
            blocks ^ mix64(np.arange(len(blocks), dtype=np.uint64) + (band << 32))
        ).view(np.int64)

    def _xor_by_block(
        self, hashes: np.ndarray, values: np.ndarray, band: int
    ) -> np.ndarray:
        blocks = np.zeros(self.slack(band) * 5 // 4 + _EXTRA_BLOCKS, np.uint64)
        np.bitwise_xor.at(
            blocks, ((hashes >> 32) * len(blocks) >> 32).astype(np.int64), values
        )
        return blocks

    def within_reach(self, difference, total_size):
        """Check whether two sets meet the threshold, given their symmetric difference size and their summed sizes."""
        return difference * (self._whole + self._shared) <= total_size * (
            self._whole - self._shared
        )

    def links(
        self, texts: list[bytes], n_left: int | None, every_link: bool
    ) -> Iterator[tuple[int, int, float]]:
        """Yield the indices and Jaccard similarity of each pair of similar texts.

        If `n_left` is set, only pairs between the first `n_left` texts and the rest are considered. Candidates whose
        sketches match on a block and are close in Hamming distance are verified against the exact shingles. Unless
        `every_link` is true, pairs already in the same connected component are skipped.
        """
        get_shingles = cache(lambda index: self.shingles(texts[index]))
        components = np.arange(len(texts))
        for left, candidates in self._close_sketches(
            [self.hashes(text) for text in texts], n_left
        ):
            for right in candidates[
                components[candidates] != components[left]
            ].tolist():
                if components[right] == components[left]:
                    continue
                total_size = len(get_shingles(left)) + len(get_shingles(right))
                overlap = len(get_shingles(left) & get_shingles(right))
                if self.within_reach(total_size - 2 * overlap, total_size):
                    yield left, right, overlap / (total_size - overlap)
                    if not every_link:
                        components[components == components[right]] = components[left]

    def _close_sketches(
        self, hash_sets: list[np.ndarray], n_left: int | None
    ) -> Iterator[tuple[int, np.ndarray]]:
        indices_by_band: dict[int, list[int]] = {}
        primary_bands = np.zeros(len(hash_sets), np.int64)
        sizes = np.array([len(hashes) for hashes in hash_sets])
        for index, hashes in enumerate(hash_sets):
            for band in reversed(self.bands(len(hashes))):
                indices_by_band.setdefault(band, []).append(index)
                primary_bands[index] = band
        for band in set(primary_bands.tolist()) - {0}:
            members = np.array(indices_by_band[band])
            sketches = np.stack(
                [self.sketch(hash_sets[index], band) for index in members]
            )
            for row, left in enumerate(
                members[members < (n_left or members[-1])].tolist()
            ):
                start = np.searchsorted(members, n_left) if n_left else row + 1
                candidates = members[start:]
                diff_bits = sketches[start:] ^ sketches[row]
                distance = np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int64)
                is_close = (diff_bits == 0).any(axis=1) & self.within_reach(
                    distance, sizes[candidates] + sizes[left]
                )
                yield left, candidates[
                    is_close
                    & (
                        np.maximum(primary_bands[candidates], primary_bands[left])
                        == band
                    )
                ]
