"""Tests for suffix arrays and substring deduplication against brute force."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text
from tests.samples import collect_sorted_rows
from wattmark.llm.substring_dedup import remove_repeated_substrings
from wattmark.llm.suffix_array import suffix_array


@given(st.lists(st.integers(0, 2), max_size=90), st.sampled_from([1, 2**29]))
def test_suffix_array_matches_naive_sort(symbols, alphabet_step):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert (
        suffix_array(np.array(symbols, np.int64) * alphabet_step).tolist() == expected
    )


def assert_matches_brute_force(docs, window, **options):
    result = remove_repeated_substrings(docs, window, **options).collect()
    assert len(result) == docs.count()
    for row, spans in zip(
        result, brute_force.find_repeated_spans([row.text for row in result], window)
    ):
        assert [tuple(span) for span in row.removed_spans] == spans
        assert row.kept_bytes == brute_force.remove_spans(row.text, spans)
        assert row.n_bytes == len((row.text or "").encode())


def test_handles_shared_passages_and_duplicate_periodic_or_long_texts(documents):
    passage = generate_text(0, 80)
    boundary_text = generate_text(1, 90)
    texts = [
        f"{generate_text(n, 60)} {passage} {generate_text(n + 50, n)}"
        for n in range(2, 12)
    ]
    texts += [
        f"<{boundary_text[:200]}>",
        f"[{boundary_text[:200]}]",
        f"<{boundary_text[-199:]}>",
        f"[{boundary_text[-199:]}]",
    ]
    texts += [
        "a" * 200,
        "b" * 201,
        "xyz" * 60_000,
        f"{generate_text(99, 50_000)} {passage}",
        *[generate_text(98, 70)] * 3,
    ]
    assert_matches_brute_force(documents(*texts, *EDGE_CASE_TEXTS), 200)


@pytest.mark.parametrize(("window", "crowd_pieces"), [(12, 10_000), (12, 20), (1, 1)])
def test_skewed_anchors_do_not_affect_results(documents, window, crowd_pieces):
    rng = random.Random(window)
    texts = ["".join(rng.choices("ab", k=rng.randrange(80))) for _ in range(60)]
    assert_matches_brute_force(
        documents(*texts), window, shard_pieces=50, crowd_pieces=crowd_pieces
    )


def test_handles_null_or_duplicate_ids_and_column_collisions(documents):
    docs = documents(
        *(generate_text(seed, 60) for seed in (1, 1, 2, 3, 4, 3)),
        ids=[7, 7, 7, None, None, 8],
    )
    colliding_columns = dict.fromkeys(
        ["key", "data", "runs", "joined", "fields", "N_BYTES", "a.b"], F.lit("x")
    )
    assert_matches_brute_force(docs.withColumns(colliding_columns), 200)
    assert remove_repeated_substrings(documents()).isEmpty()


def test_kept_text_excludes_partial_utf8_characters(documents):
    shared = generate_text(5, 60)
    deduped_df = remove_repeated_substrings(documents(f"1é{shared}é1", f"2ũ{shared}è2"))
    assert collect_sorted_rows(deduped_df, "kept_text", "kept_bytes") == [
        ("11", b"1\xc3\xa91"),
        ("22", b"2\xc5\xa82"),
    ]
