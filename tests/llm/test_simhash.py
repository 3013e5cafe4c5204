"""Tests for SimHash fingerprints, Golay keys and connected components against brute force."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text
from tests.samples import collect_sorted_rows
from wattmark.llm import golay, simhash
from wattmark.llm.components import component_roots


def test_nearest_codeword_is_a_candidate_for_every_single_bit_flip():
    patterns = golay.error_patterns()
    words = np.random.default_rng(0).integers(2**23, size=300)
    candidates = golay.nearby_codewords(words, patterns).to_pylist()
    assert {len(codewords) for codewords in candidates} == {1, 6}
    for bit in range(golay.WORD_BITS):
        flipped_candidates = golay.nearby_codewords(
            words ^ 1 << bit, patterns
        ).to_pylist()
        assert all(
            original[0] in flipped
            for original, flipped in zip(candidates, flipped_candidates)
        )


@pytest.mark.parametrize(("distance", "tile_size"), [(3, 8), (1, 256)])
def test_finds_each_similar_pair_exactly_once_in_dense_clusters(
    frame, distance, tile_size
):
    rng = random.Random(0)
    bits = [0, 5, 21, 22, 30, 42, 43, 50, 62, 63]
    masks = [
        sum(1 << bit for bit in subset)
        for size in range(4)
        for subset in combinations(bits, size)
    ]
    centres = [0, *(rng.getrandbits(64) for _ in range(4))]
    values = {(centre ^ mask) - 2**63 for centre in centres for mask in masks}
    fingerprints = frame(
        "fingerprint long", *((value,) for value in [*values, *values, None])
    )
    pairs = simhash.find_similar_pairs(fingerprints, distance, tile_size)
    assert collect_sorted_rows(pairs) == sorted(
        brute_force.find_hamming_pairs(values, distance)
    )


def test_connected_components_of_long_path_and_star_graphs(frame, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    nodes = random.Random(1).sample(range(-500, 500), 200)
    edges = {*pairwise(nodes[:120]), *((nodes[120], node) for node in nodes[120:])}
    roots = brute_force.connected_components(set(nodes), edges)
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert (
        collect_sorted_rows(component_roots(frame("a long, b long", *edges)))
        == expected
    )


def test_fingerprints_and_components_match_brute_force(documents):
    words = generate_text(1, 900).split()
    texts = [" ".join(words[:length]) for length in range(900, 700, -8)]
    texts += [
        *EDGE_CASE_TEXTS,
        "two\twords",
        "a b c a b c",
        generate_text(2, 70_000),
        "x " * 70_000,
    ]
    fingerprints = [brute_force.simhash(text) for text in texts]
    roots = brute_force.connected_components(
        set(fingerprints), brute_force.find_hamming_pairs(set(fingerprints), 3)
    )
    first_id_by_root = {}
    expected = [
        (n, value, first_id_by_root.setdefault(roots[value], n))
        for n, value in enumerate(fingerprints)
    ]

    groups = collect_sorted_rows(simhash.near_duplicate_groups(documents(*texts)))
    assert [(n, value % 2**64, component) for n, value, component in groups] == expected
    assert len(first_id_by_root) < len(set(fingerprints))


def test_dedup_keeps_one_row_per_group_despite_id_and_column_collisions(documents):
    a, b, c = (generate_text(seed, 50) for seed in range(3))
    docs = documents(
        a, a.upper(), a, b, b, c, None, "", ids=[5, 3, None, 3, 3, None, 8, 9]
    )
    docs = docs.withColumns(
        dict.fromkeys(["key", "leader", "fingerprint", "root"], F.lit("own"))
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert set(collect_sorted_rows(deduped_df, "doc_id", "text")) == {
        (3, a.upper()),
        (3, b),
        (None, c),
        (8, None),
    }
    assert collect_sorted_rows(deduped_df, "fingerprint") == [("own",)] * 4
    assert simhash.near_duplicate_groups(documents()).isEmpty()
