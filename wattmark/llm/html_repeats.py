"""Count how many distinct pages of a host contain each token window (n-gram).

Pages are deduplicated and packed into shards. A suffix array per shard groups identical windows and
counts their pages. All counts, including counts of 1, are summed per host and joined back, so the
results do not depend on the sharding. Windows are identified across shards by a 64-bit hash.
"""

import hashlib
import pickle
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmark.llm.batches import mix, offsets, run_start_mask, sliding_reduce
from wattmark.llm.suffix_array import equal_prefix_groups
from wattmark.operators.joins import join_lookup
from wattmark.scratch import held, shuffles_released, staged

# One entry per block: tags, text, and whether it is in the main content (article or main element).
Stream = tuple[tuple[str, str, bool], ...]
Batches = Iterator[pa.RecordBatch]

MIN_COVERAGE_RATIO = 0.8
# Zstandard levels: fast for data that is shuffled once, higher compression for data kept on disk.
FAST_LEVEL, DENSE_LEVEL = -1, 3
_SHARDS_SCHEMA = "host string, layout binary, shard binary, n_pages long, n_bytes long, streams binary"
_COUNTS_SCHEMA = "shard binary, windows binary, counts binary"
_BUCKETED_COUNTS_SCHEMA = f"host string, layout binary, bucket long, {_COUNTS_SCHEMA}"


@dataclass(frozen=True)
class RepetitionConfig:
    """Thresholds for classifying windows of `min_tokens` consecutive tokens.

    - repeated: occurs on two or more distinct pages.
    - template: occurs on at least `template_share` of the host's pages, and on no fewer than
      `template_pages`.
    - usual (in-content boilerplate): occurs in the main content of enough pages of a host or layout
      to meet the same threshold, or of all its pages if it has fewer than that.
    """

    min_tokens: int = 6
    template_share: float = 0.75
    template_pages: int = 5

    def least_for_template(self, n_pages: int) -> float:
        """Return the minimum page count, out of `n_pages`, for template content."""
        return max(self.template_pages, self.template_share * n_pages)

    def least_for_usual(self, n_pages: int) -> float:
        """Return the minimum page count, out of `n_pages`, for in-content boilerplate."""
        return max(2, min(n_pages, self.least_for_template(n_pages)))


def stream_key(stream: Stream) -> bytes:
    """Return the content hash used to deduplicate pages."""
    return digest(str(field) for block in stream for field in block)


def digest(lines: Iterable[str]) -> bytes:
    """Return a 128-bit hash of the given lines."""
    return hashlib.sha256("\n".join(lines).encode()).digest()[:16]


def serialize(value: Any, level: int = FAST_LEVEL) -> bytes:
    """Pickle and compress a value of built-in types for transfer between tasks."""
    return _compress(pickle.dumps(value), level)


def deserialize(data: bytes) -> Any:
    """Decompress and unpickle the output of `serialize`."""
    return pickle.loads(_decompress(data))


def _compress(data: bytes, level: int = FAST_LEVEL) -> bytes:
    return len(data).to_bytes(4) + pa.Codec("zstd", level).compress(data, asbytes=True)


def _decompress(data: bytes) -> bytes:
    return pa.decompress(data[4:], int.from_bytes(data[:4]), "zstd", asbytes=True)


class Shard:
    """Token windows for a group of distinct streams with the same host and layout."""

    def __init__(self, streams: list[Stream], repetition: RepetitionConfig):
        blocks = [block for stream in streams for block in stream]
        parts = pa.array([part for block in blocks for part in block[:2]], pa.binary())
        parts = pc.split_pattern(parts, " ")
        encoded = parts.flatten().dictionary_encode()
        self.repetition = repetition
        self.tokens = encoded.indices.to_numpy()
        self.part_bounds = parts.offsets.to_numpy()
        self.first_parts = offsets([2 * len(stream) for stream in streams])
        self.bounds = self.part_bounds[self.first_parts]
        self.is_inside = np.repeat(
            [block[2] for block in blocks], np.diff(self.part_bounds[::2])
        )

        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            self.tokens
        ]
        self.window_at = np.zeros(len(hashes), np.uint64)
        for shift in range(repetition.min_tokens):
            self.window_at = mix(self.window_at, np.roll(hashes, -shift))

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct windows and their page counts, overall and within main content."""
        n_pages = len(self.bounds) - 1
        window_size = self.repetition.min_tokens
        starts, pages, groups = equal_prefix_groups(
            self.tokens, self.bounds, window_size
        )
        windows = self.window_at[starts[run_start_mask(groups)]]
        occurrences = groups * n_pages + pages
        main_occurrences = occurrences[
            sliding_reduce(np.logical_or, self.is_inside, window_size)[starts]
        ]
        # Occurrences are already sorted except within each group, which the stable sort exploits.
        counts = [
            np.bincount(keys[run_start_mask(keys)] // n_pages, minlength=len(windows))
            for keys in map(
                partial(np.sort, kind="stable"), (occurrences, main_occurrences)
            )
        ]
        return windows, np.column_stack(counts)

    def coverage(
        self,
        windows: np.ndarray,
        counts: np.ndarray,
        host_pages: int,
        layout_pages: int,
    ) -> list[bytes]:
        """Return each stream's `repeated`, `template` and `usual` block masks as bytes.

        `windows` and `counts` are this shard's output from `find_repeated_windows`.
        """
        window_indices = self._places(windows)
        overall, host_main, layout_main = (
            self._pages_over(window_indices, column) for column in counts.T
        )
        masks = [
            overall >= 2,
            overall >= self.repetition.least_for_template(host_pages),
            (host_main >= self.repetition.least_for_usual(host_pages))
            | (layout_main >= self.repetition.least_for_usual(layout_pages)),
        ]
        ratios = [
            np.diff(offsets(m)[self.part_bounds]) / np.diff(self.part_bounds)
            for m in masks
        ]
        covered = np.array(ratios)[:, 1::2] >= MIN_COVERAGE_RATIO
        return [
            page.tobytes()
            for page in np.split(covered, self.first_parts[1:-1] // 2, axis=1)
        ]

    def _places(self, windows: np.ndarray) -> np.ndarray:
        """Return the index in `windows` of the window starting at each token.

        The index is -1 if the window is not found or extends past the end of its stream.
        """
        indices = (
            pc.index_in(self.window_at, pa.array(windows)).fill_null(-1).to_numpy()
        )
        remaining = np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(indices)
        )
        return np.where(remaining >= self.repetition.min_tokens, indices, -1)

    def _pages_over(self, indices: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the maximum page count among the windows covering each token."""
        window_size = self.repetition.min_tokens
        return sliding_reduce(
            np.maximum,
            np.pad(np.append(counts, 0)[indices], (window_size - 1, 0)),
            window_size,
        )


def find_repeated_windows(
    shard_counts: list[tuple[np.ndarray, np.ndarray]], layouts: list[bytes]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Merge a host's `Shard.counts` and return each shard's windows that occur on multiple pages.

    Each window has three totals: host pages that contain it anywhere, host pages that contain it in
    their main content, and pages of the shard's layout that contain it in their main content.
    """
    lengths = [len(windows) for windows, _ in shard_counts]
    windows, counts = map(np.concatenate, zip(*shard_counts))
    sorted_windows = np.sort(windows)
    in_several_shards = pc.is_in(
        windows, pa.array(sorted_windows[~run_start_mask(sorted_windows)])
    )
    repeated = np.flatnonzero(np.asarray(in_several_shards) | (counts[:, 0] >= 2))
    window_ids = np.unique(windows[repeated], return_inverse=True)[1]
    overall, in_main = counts[repeated].T
    layout_ids = np.repeat(
        pa.array(layouts).dictionary_encode().indices.to_numpy(), lengths
    )
    pair_ids = np.unique(
        window_ids * len(layouts) + layout_ids[repeated], return_inverse=True
    )[1]
    sums = np.column_stack(
        [
            _group_sums(window_ids, overall),
            _group_sums(window_ids, in_main),
            _group_sums(pair_ids, in_main),
        ]
    )
    ends = np.searchsorted(repeated, offsets(lengths)[1:-1])
    return list(zip(np.split(windows[repeated], ends), np.split(sums, ends)))


def host_coverage(
    streams: DataFrame, repetition: RepetitionConfig, shard_pages: int, shard_bytes: int
) -> DataFrame:
    """Compute `Shard.coverage` for each distinct (`host`, `key`) using host-wide counts.

    `streams` has one row per non-empty page, with its `layout`, `n_bytes` and serialized `stream`.
    """
    deduplicated = streams.dropDuplicates(["host", "key"]).sortWithinPartitions(
        "host", "layout"
    )
    pack = partial(_pack_shards, shard_pages, shard_bytes)
    with shuffles_released(streams.sparkSession), ExitStack() as stack:

        def persist(df: DataFrame) -> DataFrame:
            return stack.enter_context(held(df))

        shards = persist(deduplicated.mapInArrow(pack, _SHARDS_SCHEMA))
        n_buckets = F.ceil(F.sum("n_bytes") / shard_bytes).alias("buckets")
        hosts = persist(
            shards.groupBy("host").agg(F.sum("n_pages").alias("host_pages"), n_buckets)
        )
        large_hosts = hosts.filter("buckets > 1").select("host", "buckets")
        window_totals = persist(
            shards.join(large_hosts, "host", "left")
            .mapInArrow(partial(_count_windows, repetition), _BUCKETED_COUNTS_SCHEMA)
            .groupBy("host", "bucket")
            .applyInArrow(_sum_counts, _COUNTS_SCHEMA)
        )
        repeats_agg = F.collect_list(F.struct("windows", "counts")).alias("found")
        layouts = shards.groupBy("host", "layout").agg(
            F.sum("n_pages").alias("layout_pages")
        )
        page_counts = join_lookup(
            shards.select("host", "layout", "shard"), hosts, ["host"]
        )
        page_counts = join_lookup(page_counts, layouts, ["host", "layout"])
        return staged(
            shards.select("shard", "streams")
            .join(page_counts, "shard", "left")
            .join(window_totals.groupBy("shard").agg(repeats_agg), "shard", "left")
            .mapInArrow(
                partial(_compute_coverage, repetition),
                "host string, key binary, coverage binary",
            )
        )


def _rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _pack_shards(shard_pages: int, shard_bytes: int, batches: Batches) -> Batches:
    """Pack consecutive pages with the same host and layout into size-limited shards.

    Yields one row per shard, identified by the key and host of its first page.
    """

    def build_shard(pages: list[dict], n_bytes: int) -> pa.RecordBatch:
        first = pages[0]
        row = {
            "host": first["host"],
            "layout": first["layout"],
            "shard": first["key"] + first["host"].encode(),
            "n_pages": len(pages),
            "n_bytes": n_bytes,
            "streams": serialize(
                {page["key"]: deserialize(page["stream"]) for page in pages},
                DENSE_LEVEL,
            ),
        }
        return pa.RecordBatch.from_pylist([row])

    pages, n_bytes = [], 0
    for page in _rows(batches):
        is_full = len(pages) >= shard_pages or n_bytes + page["n_bytes"] > shard_bytes
        if pages and (
            is_full or any(page[col] != pages[0][col] for col in ("host", "layout"))
        ):
            yield build_shard(pages, n_bytes)
            pages, n_bytes = [], 0
        pages.append(page)
        n_bytes += page["n_bytes"]
    if pages:
        yield build_shard(pages, n_bytes)


def _count_windows(repetition: RepetitionConfig, batches: Batches) -> Batches:
    """Count each shard's windows and range-partition them by hash into the host's buckets."""
    for row in _rows(batches):
        windows, counts = Shard(
            list(deserialize(row["streams"]).values()), repetition
        ).counts()
        if not len(windows):
            continue
        bucket_ids = (
            (windows >> np.uint64(32)) * np.uint64(row["buckets"] or 1)
        ) >> np.uint64(32)
        order = np.argsort(windows)
        bucket_rows = [
            {
                "host": row["host"],
                "layout": row["layout"],
                "bucket": int(bucket_ids[indices[0]]),
                "shard": row["shard"],
                "windows": _delta_encode(windows[indices]),
                "counts": _compress(counts[indices].astype(np.int32).tobytes()),
            }
            for indices in np.split(
                order, np.flatnonzero(run_start_mask(bucket_ids[order]))[1:]
            )
        ]
        yield pa.RecordBatch.from_pylist(bucket_rows)


def _delta_encode(windows: np.ndarray) -> bytes:
    """Delta-encode sorted window hashes, byte-shuffling to group the mostly zero high bytes."""
    return (
        np.diff(windows, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()
    )


def _delta_decode(deltas: bytes) -> np.ndarray:
    return (
        np.frombuffer(deltas, np.uint8)
        .reshape(8, -1)
        .T.flatten()
        .view(np.uint64)
        .cumsum()
    )


def _sum_counts(bucket: pa.Table) -> pa.Table:
    shard_counts = [
        (_delta_decode(windows), np.frombuffer(_decompress(counts), (np.int32, 2)))
        for windows, counts in zip(
            bucket["windows"].to_pylist(), bucket["counts"].to_pylist()
        )
    ]
    repeats = find_repeated_windows(shard_counts, bucket["layout"].to_pylist())
    return pa.table(
        {
            "shard": bucket["shard"],
            "windows": [windows.tobytes() for windows, _ in repeats],
            "counts": [_compress(sums.tobytes()) for _, sums in repeats],
        }
    )


def _group_sums(groups: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum `counts` by group and return the group total for each element."""
    return np.bincount(groups, counts).astype(np.int64)[groups]


def _compute_coverage(repetition: RepetitionConfig, batches: Batches) -> Batches:
    for row in _rows(batches):
        streams, repeats = deserialize(row["streams"]), row["found"] or []
        windows = np.frombuffer(b"".join(r["windows"] for r in repeats), np.uint64)
        counts = np.frombuffer(
            b"".join(_decompress(r["counts"]) for r in repeats), (np.int64, 3)
        )
        shard = Shard(list(streams.values()), repetition)
        coverage = shard.coverage(
            windows, counts, row["host_pages"], row["layout_pages"]
        )
        yield pa.record_batch(
            {
                "host": [row["host"]] * len(streams),
                "key": list(streams),
                "coverage": coverage,
            }
        )
