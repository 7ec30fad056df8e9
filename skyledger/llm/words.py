"""Hash functions for words and word n-grams."""

import numpy as np
from xxhash import xxh3_64_intdigest


def hash_words(text: bytes) -> np.ndarray:
    """Split UTF-8 text on ASCII whitespace and return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64).view(np.int64)


def position_multipliers(width: int) -> np.ndarray:
    """Return a fixed, odd, pseudorandom multiplier for each position in an n-gram of ``width`` words."""
    return np.array(
        [xxh3_64_intdigest(b"place %d" % position) | 1 for position in range(width)],
        np.uint64,
    ).view(np.int64)


def hash_ngrams(word_hashes: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash per n-gram of ``len(multipliers)`` words: one for a shorter text, none for an empty one."""
    return (
        np.correlate(word_hashes, multipliers[: len(word_hashes)])
        if len(word_hashes)
        else word_hashes
    )
