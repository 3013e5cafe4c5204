"""List decoding for the perfect (23, 12, 7) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one codeword, its nearest codeword. A word
at distance exactly 3 is also at distance 4 from five other codewords. So if two words differ in at
most one bit, the nearest codeword of either is among the other's candidates (at most six).
"""

from itertools import combinations

import numpy as np
import pyarrow as pa

from wattmark.llm.batches import offsets

WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b1100_0111_0101


def syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial (zero for codewords)."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (GENERATOR_POLYNOMIAL << bit - CHECK_BITS)
    return words


def error_patterns() -> pa.ListArray:
    """Return the error patterns of up to four bits for each syndrome, lowest weight first."""
    bits = [1 << bit for bit in range(WORD_BITS)]
    patterns = np.array(
        [sum(subset) for weight in range(5) for subset in combinations(bits, weight)]
    )
    pattern_syndromes = syndromes(patterns)
    bounds = pa.array(offsets(np.bincount(pattern_syndromes)), pa.int32())
    return pa.ListArray.from_arrays(
        bounds, patterns[np.argsort(pattern_syndromes, kind="stable")]
    )


def nearby_codewords(words: np.ndarray, patterns: pa.ListArray) -> pa.ListArray:
    """Return the 12-bit indices of the codewords within distance 4 of each word, nearest first."""
    errors = patterns.take(syndromes(words))
    codewords = (
        words[errors.value_parent_indices().to_numpy()] ^ errors.flatten().to_numpy()
    )
    return pa.ListArray.from_arrays(errors.offsets, codewords >> CHECK_BITS)
