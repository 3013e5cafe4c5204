"""Suffix array construction for a single shard, using the DC3 (skew) algorithm.

Follows Kärkkäinen, Sanders and Burkhardt, "Linear work suffix array construction" (2006), with
NumPy sorts in place of radix sort passes.
"""

import numpy as np

from wattmark.llm.batches import run_start_mask

PREFIX_BATCH_SIZE = 2**15


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix offsets of a non-negative integer sequence, in lexicographic order."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.zeros(size + 3, np.int64)
    text[:size] = symbols
    text[:size] += 1

    # Positions 1 mod 3 extend to the sentinel, which separates the halves of the reduced string.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    triples = _pack_triples(text[sample], text[sample + 1], text[sample + 2])
    order = _fast_argsort(triples)
    is_run_start = run_start_mask(triples[order])
    if not is_run_start.all():
        triple_ranks = np.empty(len(sample), np.int64)
        triple_ranks[order] = np.cumsum(is_run_start)
        order = suffix_array(triple_ranks)
    sample = sample[order]
    return _merge_unsampled_suffixes(text, sample[sample < size])


def _merge_unsampled_suffixes(text: np.ndarray, sample: np.ndarray) -> np.ndarray:
    """Merge the suffixes at positions 0 mod 3 into the sorted sample.

    An unsampled and a sampled suffix both reach sampled positions within two symbols, so the
    ranks of those positions break any tie.
    """
    size = len(text) - 3
    rank = np.zeros(len(text), np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)
    is_mod1 = sample % 3 == 1
    mod1, mod2 = sample[is_mod1], sample[~is_mod1]

    def pair_keys(starts: np.ndarray) -> np.ndarray:
        return text[starts] * len(text) + rank[starts + 1]

    mod0 = np.arange(0, size, 3)
    mod0 = mod0[_fast_argsort(pair_keys(mod0))]
    combined = np.concatenate([mod2, mod0])
    triple_keys = _pack_triples(text[combined], text[combined + 1], rank[combined + 2])
    merge_positions = (
        np.arange(len(mod0))
        + np.searchsorted(pair_keys(mod1), pair_keys(mod0))
        + np.searchsorted(triple_keys[: len(mod2)], triple_keys[len(mod2) :])
    )
    merged = np.full(size, -1)
    merged[merge_positions] = mod0
    merged[merged < 0] = sample
    return merged


def _fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Like `argsort`, but pack indices into spare key bits, if they fit, for a faster plain sort."""
    index_bits = len(keys).bit_length()
    if int(keys.max()) >> (63 - index_bits):
        return np.argsort(keys)
    return np.sort((keys << index_bits) | np.arange(len(keys))) & (
        (1 << index_bits) - 1
    )


def _pack_triples(
    first: np.ndarray, second: np.ndarray, third: np.ndarray
) -> np.ndarray:
    """Encode each triple as a single integer, preserving lexicographic order."""
    pairs = first * (second.max() + 1) + second
    radix = int(third.max()) + 1
    if (int(pairs.max()) + 1) * radix >= 2**63:
        pairs = np.unique(pairs, return_inverse=True)[1]
    return pairs * radix + third


def equal_prefix_groups(
    symbols: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group the suffixes of concatenated strings by their first `length` symbols.

    `offsets` holds the start of each string and the end of the last. Returns, in suffix order, the
    start offset, string index and group ID of each suffix with at least `length` symbols left in
    its own string. Equal prefixes are adjacent in that order, so only adjacent pairs are compared.
    """
    string_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    starts = suffix_array(symbols)
    starts = starts[
        (np.arange(len(symbols)) + length <= offsets[1:][string_ids])[starts]
    ]
    is_run_start = np.ones(len(starts), bool)
    if len(starts):
        width = symbols.itemsize
        prefixes = np.ndarray(
            len(symbols) - length + 1, f"S{length * width}", symbols, 0, (width,)
        )
        for i in range(1, len(starts), PREFIX_BATCH_SIZE):
            batch = prefixes[starts[i - 1 : i + PREFIX_BATCH_SIZE]]
            is_run_start[i : i + PREFIX_BATCH_SIZE] = batch[1:] != batch[:-1]
    return starts, string_ids[starts], np.cumsum(is_run_start) - 1
