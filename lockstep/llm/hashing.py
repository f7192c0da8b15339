"""64-bit hashes of words and of runs of words, for use inside tasks."""

import numpy as np
from xxhash import xxh3_64_intdigest


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one. These are the constants of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class NgramHasher:
    """Hashes every run of `width` consecutive words."""

    def __init__(self, width: int):
        self._factors = mix64(np.arange(1, width + 1, dtype=np.uint64)) | 1

    def __call__(self, words: list[bytes]) -> np.ndarray:
        """One hash for each start. Fewer than `width` words are a single run, and no words are none."""
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        return (
            mix64(np.correlate(hashes, self._factors[: len(words)]))
            if words
            else hashes
        )
