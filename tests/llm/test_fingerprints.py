"""Tests for entropy scores and features against brute force, and similarity on edited texts."""

import base64
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import EDGE_CASE_TEXTS, generate_text
from tests.samples import collect_sorted_rows
from wattmark.llm import fingerprints
from wattmark.llm.fingerprints import (
    WINDOW,
    entropy_ranks,
    fingerprint_similarity,
    with_fingerprint,
)


@pytest.fixture(scope="module")
def ranks(documents):
    return entropy_ranks(
        documents(*(generate_text(seed, 300) for seed in range(20)), *EDGE_CASE_TEXTS)
    )


def text_entropy_scores(text: str) -> np.ndarray:
    return fingerprints.entropy_scores(np.frombuffer(text.encode(), np.uint8))


def test_scores_match_window_entropy():
    text = (
        "a" * 40
        + generate_text(0, 40, "bb")
        + "\0" * 5
        + "".join(map(chr, range(40, 90)))
    )
    data, expected = text.encode(), []
    for start in range(len(data) - WINDOW + 1):
        probs = np.array(list(Counter(data[start : start + WINDOW]).values())) / WINDOW
        expected.append(-1000 * (probs * np.log(probs)).sum() / np.log(WINDOW))
    np.testing.assert_allclose(text_entropy_scores(text), expected, atol=1.001)


def test_ranks_scores_above_entropy_threshold_by_ascending_frequency(documents):
    texts = [generate_text(1, 20_000), generate_text(2, 30)]
    counts = np.bincount(
        np.concatenate([text_entropy_scores(text) for text in texts]), minlength=1001
    )
    scores_by_rank = np.argsort(entropy_ranks(documents(*texts)))[
        : 1000 - fingerprints.MONOTONOUS_SCORE
    ]
    assert counts[scores_by_rank].tolist() == sorted(
        counts[fingerprints.MONOTONOUS_SCORE + 1 :]
    )


def test_selects_windows_with_at_least_min_votes_as_features(ranks, monkeypatch):
    monkeypatch.setattr(fingerprints, "WINDOWS_AT_ONCE", 256)
    texts = [generate_text(3, 400), generate_text(4, 8), "z" * 100]
    data, starts = fingerprints._concat_with_separators(
        pa.array([text.encode() for text in texts])
    )
    expected = []
    for text, start in zip(texts, starts):
        window_ranks = ranks[text_entropy_scores(text)]
        neighbourhoods = (
            range(max(i, 0), min(i + WINDOW, len(window_ranks)))
            for i in range(1 - WINDOW, len(window_ranks))
        )
        votes = Counter(
            min(windows, key=window_ranks.__getitem__) for windows in neighbourhoods
        )
        expected += [
            start + offset for offset, n in votes.items() if n >= fingerprints.MIN_VOTES
        ]
    assert fingerprints._select_feature_offsets(data, ranks).tolist() == expected


def test_similarity_reflects_text_overlap(documents, frame, ranks):
    text = generate_text(50, 400)
    other_text = generate_text(51, 400)
    long_text = generate_text(52, 40_000)
    bounds_by_pair = {
        (text, text): (1, 1),
        (text, f"a new start {text}"): (0.9, 1),
        (text, text[:1200] + other_text[1200:]): (0.35, 0.65),
        (long_text, long_text[:120_000] + generate_text(53, 20_000)): (0.4, 0.6),
        (text, other_text): (0, 0),
        ("tiny", long_text): (0, 0),
        (None, ""): (1, 1),
        ("", "a"): (0, 0),
    }
    texts = {side for pair in bounds_by_pair for side in pair}
    fingerprint_by_text = dict(
        collect_sorted_rows(
            with_fingerprint(documents(*texts), ranks), "text", "fingerprint"
        )
    )
    assert (
        len(base64.b64decode(fingerprint_by_text[long_text]))
        > 20 * len(base64.b64decode(fingerprint_by_text[text]))
        == 20 * 256
    )

    df = frame(
        "a string, b string",
        *((fingerprint_by_text[a], fingerprint_by_text[b]) for a, b in bounds_by_pair),
        (None, fingerprint_by_text[""]),
    )
    *scores, null_row = df.select(
        fingerprint_similarity(df.a, df.b), fingerprint_similarity(df.b, df.a)
    ).collect()
    assert all(
        low <= score_ab == score_ba <= high
        for (score_ab, score_ba), (low, high) in zip(scores, bounds_by_pair.values())
    )
    assert tuple(null_row) == (None, None)


def test_fingerprint_depends_only_on_text(documents, ranks):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 3 * seed) for seed in range(40))]
    docs = documents(*texts, *reversed(texts), ids=[None] * 2 * len(texts))
    fingerprints_df = with_fingerprint(docs.withColumn("fingerprint", F.lit(0)), ranks)
    assert set(
        Counter(collect_sorted_rows(fingerprints_df, "text", "fingerprint")).values()
    ) <= {2, 4}
    assert with_fingerprint(documents(), entropy_ranks(documents())).isEmpty()
