"""Substring deduplication using a difference-cover suffix array that is sharded by content.

Suffixes are compared only by their *window*, the first 200 bytes. Each is sharded by its *anchor*
(minimizer), the substring of that window with the smallest hash. Equal windows have equal anchors,
so they land in the same shard and are adjacent in suffix order. Consecutive suffixes usually share
an anchor and are shuffled as one *piece* of text, costing a few bytes per suffix instead of a row.

Three steps keep the shards small without missing any duplicates:

- Pieces whose anchor occurs only once in the corpus cannot match and are filtered out.
- Pieces are deduplicated by anchor and 64-bit digest, keeping a count of their copies.
- Pieces whose anchor is still skewed are split again, using each whole window as its own anchor.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmark.llm.batches import (
    mix,
    build_struct_lists,
    offsets,
    run_start_mask,
    sliding_reduce,
    with_batch_columns,
)
from wattmark.llm.columns import let, text_join_key, text_or_empty, with_joined_fields
from wattmark.llm.suffix_array import equal_prefix_groups
from wattmark.operators.joins import join_lookup
from wattmark.scratch import held, shuffles_released, staged

PIECES_SCHEMA = "pieces array<struct<start int, length int, anchor long, sightings int, digest long>>"
RUNS_SCHEMA = "anchor long, digest long, runs array<struct<start long, end long>>"
PIECE_KEY = ["anchor", "digest"]
WINDOWS_AT_ONCE = 2**17


def remove_repeated_substrings(
    docs: DataFrame, window: int = 200, shard_pieces: int = 512, crowd_pieces: int = 512
) -> DataFrame:
    """Remove each byte of `text` covered by a `window`-byte substring that occurs more than once.

    All occurrences are removed, even within one document, and matches never span documents. Adds:

    - `n_bytes`: the UTF-8 length of the text;
    - `removed_spans`: the maximal removed ranges, as byte offsets `start` and `end` (exclusive);
    - `kept_bytes`: the remaining bytes, in order;
    - `kept_text`: the remaining text, excluding partial characters at span boundaries.

    Nothing is removed from null, empty or short texts. Duplicate rows count as repeats, and null or
    duplicate ids do not affect the result. `shard_pieces` is the average number of pieces per
    shard, and `crowd_pieces` is the skew threshold in pieces per anchor; neither affects the result.
    """
    if window < 1:
        raise ValueError("window must be at least one byte")
    search = _RepeatedWindowSearch(
        window, max(1, window // 3), shard_pieces, crowd_pieces
    )
    data = text_or_empty().cast("binary")
    texts = docs.select(
        text_join_key().alias("key"), data.alias("data"), F.lit(1).alias("copies")
    )

    def build_result(data: Column, spans: Column) -> Column:
        char_aligned_spans = F.transform(
            spans, lambda span: _expand_to_char_boundaries(data, span)
        )
        return F.struct(
            F.length(data).cast("long").alias("n_bytes"),
            spans.alias("removed_spans"),
            _remove_spans(data, spans).cast("binary").alias("kept_bytes"),
            _remove_spans(data, char_aligned_spans).alias("kept_text"),
        )

    def apply_removals(row: Column) -> Column:
        return let(
            data, lambda bound: build_result(bound, F.coalesce(row.runs, F.array()))
        )

    with shuffles_released(docs.sparkSession):
        runs = search.repeated_runs(texts)
    return with_joined_fields(docs, runs, apply_removals)


@dataclass(frozen=True)
class _RepeatedWindowSearch:
    """Finds repeated windows using a fixed anchor length."""

    window: int
    anchor: int
    shard_pieces: int
    crowd_pieces: int

    def repeated_runs(self, texts: DataFrame) -> DataFrame:
        """Given (key, data, copies), return each key's maximal byte `runs` of repeated windows."""
        with held(self._cut(texts)) as pieces:
            occurrences = F.sum(F.col("copies") * F.col("sightings")).alias("n")
            repeated_anchors = (
                pieces.groupBy("anchor")
                .agg(occurrences)
                .filter("n > 1")
                .select("anchor")
            )
            with (
                held(
                    join_lookup(pieces, repeated_anchors, ["anchor"], "left_semi")
                ) as candidates,
                held(_deduplicate_pieces(candidates, texts)) as distinct,
            ):
                piece_runs = join_lookup(
                    candidates, self._runs_in_pieces(distinct), PIECE_KEY, "inner"
                ).select("key", F.col("start").alias("shift"), F.inline("runs"))
                run = F.struct(
                    *((F.col(c) + F.col("shift")).alias(c) for c in ("start", "end"))
                )
                runs = piece_runs.groupBy("key").agg(
                    F.sort_array(F.collect_set(run)).alias("runs")
                )
                return staged(
                    runs.withColumn("runs", let(F.col("runs"), _merge_ranges))
                )

    def _cut(self, texts: DataFrame) -> DataFrame:
        split_batch = partial(
            _split_texts_into_pieces, window=self.window, anchor=self.anchor
        )
        pieces = with_batch_columns(texts, split_batch, PIECES_SCHEMA, F.col("data"))
        return pieces.select("key", "copies", F.inline("pieces"))

    def _runs_in_pieces(self, pieces: DataFrame) -> DataFrame:
        """Return the repeated runs within deduplicated pieces, as (anchor, digest, runs)."""
        anchor_counts = pieces.groupBy("anchor").count()
        skewed_anchors = staged(
            anchor_counts.filter(F.col("count") > self.crowd_pieces).select("anchor")
        )
        if self.anchor == self.window or skewed_anchors.isEmpty():
            return self._sort_shards(pieces)
        full_window_search = replace(self, anchor=self.window)
        skewed_pieces = pieces.join(skewed_anchors, "anchor", "left_semi")
        skewed_runs = full_window_search.repeated_runs(
            skewed_pieces.select(F.struct(*PIECE_KEY).alias("key"), "data", "copies")
        )
        unskewed_runs = self._sort_shards(
            pieces.join(skewed_anchors, "anchor", "left_anti")
        )
        return unskewed_runs.unionByName(skewed_runs.select("key.*", "runs"))

    def _sort_shards(self, pieces: DataFrame) -> DataFrame:
        n_shards = pieces.count() // self.shard_pieces + 1
        window = self.window
        return (
            pieces.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(n_shards)))
            .groupBy("shard")
            .applyInArrow(lambda shard: _find_repeated_runs(shard, window), RUNS_SCHEMA)
        )


def _split_texts_into_pieces(
    texts: pa.Array, window: int, anchor: int
) -> list[pa.Array]:
    fields = ["start", "length", "anchor", "sightings", "digest"]
    empty = np.empty((len(fields), 0), np.int64)
    tables = [
        np.hstack([empty, *_split_into_pieces(data, window, anchor)])
        for data in texts.to_pylist()
    ]
    return [
        build_struct_lists(
            [table.shape[1] for table in tables], **dict(zip(fields, np.hstack(tables)))
        )
    ]


def _split_into_pieces(data: bytes, window: int, anchor: int) -> Iterator[np.ndarray]:
    """Group a text's consecutive windows by anchor into pieces, each shorter than two windows.

    `sightings` counts the distinct anchor positions among a piece's windows. It exceeds 1 in
    periodic text, where a window can repeat within its own piece.
    """
    for offset in range(0, len(data) - window + 1, WINDOWS_AT_ONCE):
        chunk = data[offset : offset + WINDOWS_AT_ONCE + window - 1]
        symbols = np.frombuffer(chunk, np.uint8).astype(np.uint64)
        hashes = sliding_reduce(mix, symbols, anchor).view(np.int64)
        sort_keys = hashes & -(2**32) | np.arange(len(hashes))
        anchor_positions = sliding_reduce(
            np.minimum, sort_keys, window - anchor + 1
        ) & (2**32 - 1)

        change_points = np.flatnonzero(run_start_mask(anchor_positions))
        anchors = hashes[anchor_positions[change_points]]
        is_run_start = run_start_mask(anchors)
        run_offsets = change_points - np.maximum.accumulate(
            change_points * is_run_start
        )
        split_indices = np.flatnonzero(
            is_run_start | run_start_mask(run_offsets // anchor)
        )
        occurrences = np.append(split_indices[1:], len(change_points)) - split_indices
        starts = change_points[split_indices]
        ends = np.append(starts[1:], len(anchor_positions)) + window - 1
        contents = (
            chunk[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        )
        digests = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, contents)), "<i8")
        yield np.array(
            [
                starts + offset,
                ends - starts,
                anchors[split_indices],
                occurrences,
                digests,
            ]
        )


def _find_repeated_runs(shard: pa.Table, window: int) -> pa.Table:
    """Find each piece's runs of windows that occur more than once in the shard, counting copies."""
    pieces = shard["data"].to_pylist()
    symbols = np.frombuffer(b"".join(pieces), np.uint8)
    bounds = offsets([len(piece) for piece in pieces])
    starts, piece_ids, groups = equal_prefix_groups(symbols, bounds, window)
    is_repeated = np.bincount(groups, shard["copies"].to_numpy()[piece_ids])[groups] > 1

    starts = np.sort(starts[is_repeated])
    piece_ids = np.sort(piece_ids[is_repeated])
    is_run_start = run_start_mask(starts - np.arange(len(starts))) | run_start_mask(
        piece_ids
    )
    starts -= bounds[piece_ids]
    matched_ids, counts = np.unique(piece_ids[is_run_start], return_counts=True)
    runs = build_struct_lists(
        counts,
        start=starts[is_run_start],
        end=starts[np.roll(is_run_start, -1)] + window,
    )
    return shard.select(PIECE_KEY).take(matched_ids).append_column("runs", runs)


def _deduplicate_pieces(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct piece with its total `copies` and the bytes of its first occurrence."""
    distinct = pieces.groupBy(*PIECE_KEY).agg(
        F.sum("copies").alias("copies"),
        F.min(F.struct("key", "start", "length")).alias("first"),
    )
    pieces_by_text = distinct.groupBy("first.key").agg(
        F.collect_list(
            F.struct(*PIECE_KEY, "copies", "first.start", "first.length")
        ).alias("wanted")
    )

    def attach_bytes(data: Column) -> Column:
        return F.transform(
            "wanted",
            lambda p: p.withField("data", F.substring(data, p.start + 1, p.length)),
        )

    extracted = join_lookup(texts, pieces_by_text, ["key"], "inner").select(
        F.inline(let(F.col("data"), attach_bytes))
    )
    return extracted.select(*PIECE_KEY, "copies", "data").distinct()


def _merge_ranges(runs: Column) -> Column:
    """Merge overlapping or adjacent ranges. Starts and ends both ascend, so compare neighbours."""
    first_runs = F.filter(
        runs, lambda run, i: (i == 0) | (run.start > F.get(runs, i - 1).end)
    )
    last_runs = F.filter(
        runs,
        lambda run, i: (i == F.size(runs) - 1) | (F.get(runs, i + 1).start > run.end),
    )
    return F.zip_with(
        first_runs,
        last_runs,
        lambda a, b: F.struct(a.start.alias("start"), b.end.alias("end")),
    )


def _expand_to_char_boundaries(data: Column, span: Column) -> Column:
    """Expand a byte span to the nearest UTF-8 character boundaries."""

    def find_boundary(offset: Column, direction: int) -> Column:
        def is_continuation_byte(pos: Column) -> Column:
            return F.substring(data, (pos + 1).cast("int"), 1).between(b"\x80", b"\xbf")

        candidates = [offset + direction * step for step in range(4)]
        return F.coalesce(
            *(F.when(~is_continuation_byte(pos), pos) for pos in candidates), offset
        )

    return F.struct(
        find_boundary(span.start, -1).alias("start"),
        find_boundary(span.end, 1).alias("end"),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Remove the spans from `data` and return the remaining bytes as a string."""
    segments = F.zip_with(
        F.array_prepend(spans.end, 0).cast("array<int>"),
        F.array_append(spans.start, F.length(data)).cast("array<int>"),
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(segments, "")
