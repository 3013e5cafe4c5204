"""Helpers for running NumPy and Arrow code on text batches with bounded memory."""

from collections.abc import Callable, Hashable, Iterator, Sequence
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wattmark.llm.columns import text_or_empty, with_struct_fields
from wattmark.session import apply_tuning

T = TypeVar("T")

CHUNK_BYTES = 4 * 2**20
# Cap Arrow batches by bytes. Otherwise a batch holds 10,000 rows regardless of text length.
SPARK_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES)}


def with_batch_columns(
    df: DataFrame,
    batch_fn: Callable[[pa.Array], Sequence[Any]],
    schema: str,
    input_col: Column | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `batch_fn` to chunks of complete texts.

    `input_col` must be a string or binary column without nulls. It defaults to `text`, with invalid
    UTF-8 bytes replaced by U+FFFD.
    """
    apply_tuning(df.sparkSession, SPARK_CONF)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    @F.arrow_udf(result_type)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in _iter_chunks(batch, chunk_bytes):
                columns = zip(batch_fn(texts), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    input_col = F.make_valid_utf8(text_or_empty()) if input_col is None else input_col
    return with_struct_fields(df, compute_columns(input_col))


def _iter_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    chunk_ids = offsets(pc.binary_length(texts).to_numpy())[:-1] // chunk_bytes
    _, starts, counts = np.unique(chunk_ids, return_index=True, return_counts=True)
    return (texts.slice(start, count) for start, count in zip(starts, counts))


def broadcast_model(spark: SparkSession, model: T) -> Callable[[], T]:
    """Broadcast a model of bounded size and return a getter for it.

    Each worker reuses its deserialized copy, including any caches, across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(model)})

    def get_model() -> T:
        if "copy" not in broadcast.value:
            broadcast.value["copy"] = cloudpickle.loads(broadcast.value["pickled"])
        return broadcast.value["copy"]

    return get_model


def offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def build_struct_lists(counts: Sequence[int], **fields: Any) -> pa.ListArray:
    """Build an array of struct lists from the list lengths and one flat array per field."""
    structs = pa.StructArray.from_arrays(
        [pa.array(v) for v in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(pa.array(offsets(counts), pa.int32()), structs)


def sliding_reduce(
    reduce_fn: Callable, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Reduce each sliding window by span doubling. Spans overlap, so `reduce_fn` must be idempotent."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = reduce_fn(values[:-step], values[step:])
        span += step
    return values


def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ordered pair of uint64 values."""
    hashes = left * np.uint64(0x9E3779B97F4A7C15)
    hashes += right
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes


class BoundedCache(dict):
    """Memoization cache that does not store keys longer than `longest` and is cleared when full."""

    def __init__(
        self, function: Callable[[Any], Any], capacity: int = 690_000, longest: int = 64
    ):
        super().__init__()
        self.function = function
        self.capacity = capacity
        self.longest = longest

    def __missing__(self, key: Hashable) -> Any:
        result = self.function(key)
        if len(key) <= self.longest:
            if len(self) >= self.capacity:
                self.clear()
            self[key] = result
        return result
