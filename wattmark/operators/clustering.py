"""Cluster readings for a partitioned write, using a fraction of the bytes of a plain shuffle.

A reading takes several times more space in a row-based shuffle than in a file. To reduce this, rows
with the same target partition are shuffled together in blocks of Parquet-encoded columns.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from wattmark.operators.sizing import estimate_task_count

PARTITION_COLUMN = "_share"
BUFFER_BYTES, BLOCK_ROWS = 64 << 20, 20_000
# Each task decodes its blocks in this many batches, to avoid holding them all as arrays at once.
TURNS = 64
PACKABLE_TYPES = {"boolean", "int", "bigint", "double", "string", "date", "timestamp"}


def cluster(df: DataFrame, partition_by: Sequence[str], series: str) -> DataFrame:
    """Repartition rows evenly across tasks and add the partition ID as `PARTITION_COLUMN`.

    Rows with the same `partition_by` and `series` values get the same ID, and a grouping or window
    whose keys include `PARTITION_COLUMN` needs no further shuffle. The `partition_by` columns
    identify table partitions, such as months, whose row counts are collected to the driver. Each
    task spans as few table partitions as possible.

    Inputs that fit in one block, or have types outside `PACKABLE_TYPES`, use a plain shuffle.
    """
    assigned_df, num_tasks = _assign_partitions(df, partition_by, series)
    if num_tasks == 1 or not {dtype for _, dtype in df.dtypes} <= PACKABLE_TYPES:
        return assigned_df.repartitionById(num_tasks, PARTITION_COLUMN)
    blocks_df = _pack_blocks(assigned_df).repartitionById(num_tasks, PARTITION_COLUMN)
    # Spark loses output partitioning after a scalar Python UDF, but keeps it after an aggregate.
    batch_id = F.pmod(F.xxhash64(*df.columns), F.lit(TURNS))
    unpacked_df = blocks_df.groupBy(PARTITION_COLUMN, batch_id).agg(
        *map(_unpack_column, df.schema)
    )
    return unpacked_df.select(
        F.inline(F.arrays_zip(*map(_decode_dictionary, df.columns))), PARTITION_COLUMN
    )


def _assign_partitions(
    df: DataFrame, partition_by: Sequence[str], series: str
) -> tuple[DataFrame, int]:
    """Add `PARTITION_COLUMN` and return the result with the number of tasks.

    Table partitions get consecutive row offset ranges, and each series is hashed to an offset in
    its partition's range. The combined range is then split evenly across tasks.
    """
    spark = df.sparkSession
    partition_hash = F.xxhash64(*partition_by).alias("_partition")
    sizes = dict(sorted(df.groupBy(partition_hash).count().collect()))
    *starts, total_rows = accumulate(sizes.values(), initial=0)
    if total_rows <= BLOCK_ROWS:
        # Always 0, but a literal would be optimised out of downstream grouping keys.
        return df.withColumn(PARTITION_COLUMN, F.pmod(F.hash(series), F.lit(1))), 1
    ranges = pa.table(
        {"_partition": list(sizes), "_start": starts, "_size": list(sizes.values())}
    )
    joined_df = df.select("*", partition_hash).join(
        F.broadcast(spark.createDataFrame(ranges)), "_partition", "left"
    )
    offset = F.col("_start") + F.pmod(F.xxhash64("_partition", series), F.col("_size"))
    num_tasks = estimate_task_count(spark, total_rows)
    partition_id = F.coalesce(F.floor(offset * num_tasks / total_rows), F.lit(0)).cast(
        "int"
    )
    return (
        joined_df.select(*df.columns, partition_id.alias(PARTITION_COLUMN)),
        num_tasks,
    )


def _pack_blocks(df: DataFrame) -> DataFrame:
    """Return one row per block, with `PARTITION_COLUMN` and all other columns as Parquet bytes."""
    data_cols = [name for name in df.columns if name != PARTITION_COLUMN]

    def encode_column(values: pa.Array) -> bytes:
        delta_options = {
            "use_dictionary": False,
            "column_encoding": "DELTA_BINARY_PACKED",
        }
        options = delta_options if pa.types.is_integer(values.type) else {}
        base_options = {"store_schema": False, "write_statistics": False}
        sink = pa.BufferOutputStream()
        pq.write_table(
            pa.table({"v": values}), sink, compression="zstd", **base_options, **options
        )
        return sink.getvalue().to_pybytes()

    def build_blocks(buffered: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(buffered)
        partition_ids = table[PARTITION_COLUMN].to_numpy()
        order = np.argsort(partition_ids, kind="stable")
        block_indices = [
            indices[start : start + BLOCK_ROWS]
            for indices in np.split(
                order, np.flatnonzero(np.diff(partition_ids[order])) + 1
            )
            for start in range(0, len(indices), BLOCK_ROWS)
        ]
        packed = {
            PARTITION_COLUMN: partition_ids[[block[0] for block in block_indices]]
        }
        for name in data_cols:
            values = table[name].combine_chunks()
            packed[name] = [
                encode_column(values.take(block)) for block in block_indices
            ]
        return pa.record_batch(packed)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered, buffered_bytes = [], 0
        for batch in batches:
            buffered.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= BUFFER_BYTES:
                yield build_blocks(buffered)
                buffered, buffered_bytes = [], 0
        if buffered:
            yield build_blocks(buffered)

    return df.mapInArrow(
        pack,
        ", ".join([f"{PARTITION_COLUMN} int", *(f"`{n}` binary" for n in data_cols)]),
    )


def _unpack_column(field: StructField) -> Column:
    """Aggregate a column's blocks into a dictionary (`distinct`) and per-row indices (`places`)."""

    @F.arrow_udf(
        f"struct<distinct: array<{field.dataType.simpleString()}>, places: array<int>>"
    )
    def unpack(blocks: pa.Array) -> dict:
        files = (pq.ParquetFile(pa.BufferReader(block.as_buffer())) for block in blocks)
        values = pa.concat_tables([file.read(use_threads=False) for file in files])["v"]
        encoded = values.combine_chunks().dictionary_encode()
        dictionary = encoded.dictionary
        if pa.types.is_temporal(dictionary.type):
            dictionary = dictionary.view(f"int{dictionary.type.bit_width}")
        # Return NumPy arrays, since Arrow arrays would be converted element by element.
        return {
            "distinct": dictionary.to_numpy(zero_copy_only=False),
            "places": encoded.indices.fill_null(-1).to_numpy(),
        }

    return unpack(field.name).alias(field.name)


def _decode_dictionary(name: str) -> Column:
    column = F.col(name)
    return F.transform(
        column["places"], lambda index: F.get(column["distinct"], index)
    ).alias(name)
