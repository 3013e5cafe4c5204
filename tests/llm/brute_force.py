"""Brute-force, single-machine reference implementations of the operators."""

import re
from collections import Counter
from itertools import combinations

import xxhash


def find_repeated_spans(
    texts: list[str | None], window: int
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte ranges covered by windows that occur more than once."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + window] for data in encoded for i in range(len(data) - window + 1)
    )
    spans = []
    for data in encoded:
        covered = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if counts[data[i : i + window]] > 1:
                covered[i : i + window] = b"x" * window
        spans.append([match.span() for match in re.finditer(b"x+", covered)])
    return spans


def remove_spans(text: str | None, spans: list[tuple[int, int]]) -> bytes:
    data = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del data[start:end]
    return bytes(data)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_hamming_pairs(values: set[int], max_distance: int) -> set[tuple[int, int]]:
    pairs = combinations(sorted(values), 2)
    return {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance}


def connected_components(
    nodes: set[int], edges: set[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    """Return the number of bins used by the best-fit decreasing heuristic."""
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit = min((space for space in free_space if space >= length), default=None)
        if best_fit is None:
            free_space.append(capacity - length)
        else:
            free_space[free_space.index(best_fit)] -= length
    return len(free_space)
