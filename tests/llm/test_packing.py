"""Tests that splitting and packing are lossless and use no more bins than best-fit decreasing."""

from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.brute_force import best_fit_decreasing
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text
from tests.samples import collect_sorted_rows
from wattmark.llm.corpus import tokenizer_path
from wattmark.llm.grouping_ga import Island
from wattmark.llm.packing import (
    SearchConfig,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from wattmark.llm.queries import PACKING_TOKENIZER


def make_triplet_lengths(n_bins: int) -> list[int]:
    """Return lengths for `n_bins` triplets that each sum to 100, an optimum greedy packing misses."""
    pairs = np.random.default_rng(0).integers([38, 25], [48, 28], size=(n_bins, 2))
    return np.column_stack([pairs, 100 - pairs.sum(axis=1)]).ravel().tolist()


def assert_contiguous(packed_df, capacity) -> int:
    sequences = groupby(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length"),
        lambda row: row[0],
    )
    layouts = [list(zip(*rows))[1:] for _, rows in sequences]
    for offsets, lengths in layouts:
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(layouts)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_documents_round_trip_through_packed_sequences(documents, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_text(0, 20_000),
        *(generate_text(n, n) for n in range(60)),
    ]
    pieces = tokenize_and_split(documents(*texts), tokenizer_path(name), capacity=64)
    packed_df = pack_pieces(pieces, 64, SearchConfig(shard_pieces=400)).checkpoint()
    assert_contiguous(packed_df, 64)

    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    recovered_ids = [[] for _ in texts]
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert row.start == len(recovered_ids[row.doc_id]) == 64 * row.piece
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")
        recovered_ids[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    assert recovered_ids == [
        [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in texts
    ]


def test_crossover_assigns_every_item_once_within_capacity():
    island = Island(np.array(make_triplet_lengths(40)), 100, np.random.default_rng(0))
    recipient, donor = (island.best_fit(np.full(120, -1), disorder=1) for _ in range(2))
    for _ in range(200):
        recipient, donor = donor, island.crossover(recipient, donor)
        bin_loads = np.bincount(donor, island.lengths)
        assert (
            0 < bin_loads.min() and bin_loads.max() <= 100 and bin_loads.sum() == 4000
        )


def test_genetic_search_beats_best_fit_decreasing_and_is_deterministic(frame):
    lengths = make_triplet_lengths(100)
    pieces = frame("doc_id long, length long", *enumerate(lengths)).withColumn(
        "piece", F.lit(0)
    )
    packed_df = pack_pieces(pieces, 100).checkpoint()
    short_search_df = pack_pieces(pieces, 100, SearchConfig(epochs=1, generations=3))
    assert (
        assert_contiguous(packed_df, 100)
        < assert_contiguous(short_search_df, 100)
        <= best_fit_decreasing(lengths, 100)
    )
    assert collect_sorted_rows(
        pack_pieces(pieces.repartition(3), 100)
    ) == collect_sorted_rows(packed_df)


def test_packs_all_duplicate_rows_with_null_ids_across_shards(frame, documents):
    pieces = frame("doc_id long, piece int, length long", *[(None, 0, 5)] * 300)
    pieces = pieces.withColumns(
        dict.fromkeys(["row", "shard", "place", "offset"], F.lit("own"))
    )
    packed_df = pack_pieces(pieces, 10, SearchConfig(shard_pieces=101)).checkpoint()
    assert collect_sorted_rows(packed_df, "row", "place") == [("own", "own")] * 300
    assert 150 <= assert_contiguous(packed_df, 10) <= 151
    assert (
        len(
            {
                sequence_id >> 32
                for (sequence_id,) in collect_sorted_rows(packed_df, "sequence_id")
            }
        )
        == 3
    )
    assert pack_pieces(
        tokenize_and_split(documents(), tokenizer_path(PACKING_TOKENIZER))
    ).isEmpty()
