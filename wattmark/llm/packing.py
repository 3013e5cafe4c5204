"""Packing tokenized documents into training sequences, cutting only those that are too long.

The pieces are dealt by hash into shards of a few thousand, each with the corpus's mix of lengths.
Several islands search for each shard's packing side by side, with a grouping genetic algorithm.
Between epochs a shuffle passes each island's best packing on to the next island.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattmark.llm.batches import broadcast_model, with_batch_columns
from wattmark.llm.columns import indices, let, unique_column_name, with_struct_fields
from wattmark.llm.grouping_ga import Island
from wattmark.operators.joins import join_lookup
from wattmark.scratch import staged

ID_BYTES = 4
KNOWN_WORDS, WORDS_PER_CALL = 2**20, 500


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, separator_id: int = 0
) -> DataFrame:
    """Tokenize each `text`, append the separator, and cut it into pieces of `capacity` tokens.

    Returns `doc_id`, `piece` (from 0), `start`, `length` and `ids`, which are little-endian
    unsigned 32-bit integers. Only a document's last piece can be shorter. A null or empty text is
    one piece that holds the separator. Every row gives its own pieces, whatever its id, and other
    columns are ignored.
    """
    encoder = broadcast_model(
        docs.sparkSession, _Encoder(Path(tokenizer_file).read_text("utf-8"))
    )
    texts = docs.select("doc_id", "text")
    encoded = with_batch_columns(
        texts, lambda chunk: [encoder().encode(chunk)], "ids binary"
    )
    ids = F.concat("ids", F.lit(separator_id.to_bytes(ID_BYTES, "little")))
    step = capacity * ID_BYTES
    parts = let(
        ids,
        lambda whole: F.transform(
            indices(F.ceil(F.length(whole) / step)),
            lambda i: F.substring(whole, i * step + 1, step),
        ),
    )
    return encoded.select("doc_id", F.posexplode(parts).alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.length("ids") / ID_BYTES).cast("long").alias("length"),
        "ids",
    )


@dataclass(frozen=True)
class SearchConfig:
    """How hard to search. An epoch gives each island of each shard `generations` new packings."""

    shard_pieces: int = 8192
    islands: int = 4
    epochs: int = 3
    population: int = 4
    generations: int = 30


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Add each piece's `sequence_id` and its `offset` there, gapless from 0.

    Reads `doc_id`, `piece` and `length`, which must be from 1 to `capacity`. Every row is placed
    once, also if it repeats another or has a null id. No shard takes more sequences than best-fit
    decreasing would. If (`doc_id`, `piece`) is unique, the result is the same on every run.
    """
    row = unique_column_name(pieces, "row")
    # Stored with their numbers, so that a repeated task finds the same ones.
    numbered = staged(pieces.withColumn(row, F.monotonically_increasing_id()))
    n_shards = numbered.count() // search.shard_pieces + 1
    items = numbered.select("length", "doc_id", "piece", F.col(row).alias("row"))
    shards = staged(_shard_items(items, n_shards))

    best = _find_best_packings(
        shards.select("shard", "items.length"), n_shards, capacity, search
    )
    placed = shards.join(best, "shard").select(
        "shard", F.posexplode(F.arrays_zip("items", "packing")).alias("slot", "item")
    )
    length = F.col("item.items.length")
    so_far = Window.partitionBy("shard", "item.packing").orderBy("slot")
    place = F.struct(
        (F.col("shard") * 2**32 + F.col("item.packing")).alias("sequence_id"),
        (F.sum(length).over(so_far) - length).alias("offset"),
    )
    name = unique_column_name(numbered, "place")
    places = placed.select(F.col("item.items.row").alias(row), place.alias(name))
    return with_struct_fields(numbered.join(places, row), F.col(name)).drop(row, name)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence: its `ids`, and the `offsets` at which its pieces start."""
    in_order = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(in_order)
        .select(
            "sequence_id",
            F.aggregate("pieces.ids", F.lit(b""), lambda a, b: F.concat(a, b)).alias(
                "ids"
            ),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _shard_items(items: DataFrame, n_shards: int) -> DataFrame:
    """Each shard's items in a fixed order. Those that share a name are spread by their row."""
    named = items.withColumn("name", F.xxhash64("doc_id", "piece"))
    shared = named.groupBy("name").count().filter("count > 1")
    salt = F.when(F.col("count").isNotNull(), F.col("row"))
    return (
        join_lookup(named, shared, ["name"])
        .groupBy(F.pmod(F.xxhash64("name", salt), F.lit(n_shards)).alias("shard"))
        .agg(F.sort_array(F.collect_list(F.struct(*items.columns))).alias("items"))
    )


def _find_best_packings(
    shards: DataFrame, n_shards: int, capacity: int, search: SearchConfig
) -> DataFrame:
    """From each shard's list `length`, the best `packing` that any of its islands finds."""

    @F.arrow_udf("array<array<int>>")
    def evolved(lengths: pa.Array, populations: pa.Array, seeds: pa.Array) -> pa.Array:
        def each_island() -> Iterator[list[np.ndarray]]:
            for sizes, population, seed in zip(lengths, populations, seeds.to_pylist()):
                sizes = sizes.values.fill_null(0).to_numpy()
                if not 0 < sizes.min() <= sizes.max() <= capacity:
                    raise ValueError(
                        f"Every piece must have from 1 to {capacity} tokens"
                    )
                island = Island(sizes, capacity, np.random.default_rng(seed % 2**64))
                known = [packing.values.to_numpy() for packing in population.values]
                yield island.evolve(known, search.population, search.generations)

        found = [
            [packing.astype(np.int32) for packing in island] for island in each_island()
        ]
        return pa.array(found, pa.list_(pa.list_(pa.int32())))

    # Islands are small but slow, so their tasks are not left to be merged by size.
    tasks = max(shards.sparkSession.sparkContext.defaultParallelism, n_shards // 4)
    arrivals = shards.withColumns(
        {
            "island": F.explode(indices(F.lit(search.islands))),
            "population": F.array().cast("array<array<int>>"),
        }
    )
    for epoch in range(search.epochs):
        gathered = (
            arrivals.repartition(tasks, "shard", "island")
            .groupBy("shard", "island")
            .agg(
                F.first("length", ignorenulls=True).alias("length"),
                F.sort_array(F.flatten(F.collect_list("population"))).alias(
                    "population"
                ),
            )
        )
        seed = F.xxhash64("shard", "island", F.lit(epoch))
        islands = gathered.withColumn(
            "population", evolved("length", "population", seed)
        )
        residents = F.struct("island", "length", "population")
        migrant = F.struct(
            ((F.col("island") + 1) % search.islands).alias("island"),
            F.lit(None).alias("length"),
            F.slice("population", 1, 1).alias("population"),
        )
        arrivals = islands.select("shard", F.inline(F.array(residents, migrant)))
    elites = islands.select("shard", F.col("population")[0].alias("packing"))
    fewest_bins = F.min(F.struct(F.array_max("packing"), "packing"))
    return elites.groupBy("shard").agg(fewest_bins.packing.alias("packing"))


@dataclass
class _Encoder:
    """A worker's tokenizer. If it drops white space, each distinct word is encoded only once."""

    definition: str
    words: pa.Array = field(default_factory=lambda: pa.array([], pa.string()))
    word_ids: pa.Array = field(default_factory=lambda: pa.array([], pa.binary()))

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._line_tokenizer is None:
            return pa.array(
                [
                    ids.tobytes()
                    for ids in _tokenize_texts(self._tokenizer, texts.to_pylist())
                ]
            )
        tokens = pc.ascii_split_whitespace(texts)
        words = tokens.flatten().dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(tokens.offsets, ids), b"")

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words. New ones are encoded as lines, and kept if there is room."""
        wanted = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        places = np.full(len(words), -1)
        places[wanted[wanted >= 0]] = np.flatnonzero(wanted >= 0)
        new = words.filter(places < 0)
        places[places < 0] = len(self.words) + np.arange(len(new))

        listed = new.to_numpy(zero_copy_only=False)
        lines = [
            "\n".join([*listed[i : i + WORDS_PER_CALL], ""])
            for i in range(0, len(new) + 1, WORDS_PER_CALL)
        ]
        ids = np.concatenate(list(_tokenize_texts(self._line_tokenizer, lines)))
        is_break = ids == self._line_tokenizer.token_to_id("\n")
        bounds = np.append(0, np.flatnonzero(is_break) - np.arange(len(new))) * ID_BYTES
        buffers = [
            None,
            pa.py_buffer(bounds.astype(np.int32)),
            pa.py_buffer(ids[~is_break]),
        ]
        known = pa.concat_arrays(
            [self.word_ids, pa.Array.from_buffers(pa.binary(), len(new), buffers)]
        )
        if len(known) <= KNOWN_WORDS and known.nbytes <= 32 * KNOWN_WORDS:
            self.words, self.word_ids = pa.concat_arrays([self.words, new]), known
        return known.take(places)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _line_tokenizer(self) -> Tokenizer | None:
        """The tokenizer with a token for the line break, unless white space matters to it."""
        probe = " one  two,\n3\t(four) "
        whole, *parts = _tokenize_texts(self._tokenizer, [probe, *probe.split()])
        if not np.array_equal(whole, np.concatenate(parts)):
            return None
        self._tokenizer.add_special_tokens(["\n"])
        return self._tokenizer


def _tokenize_texts(tokenizer: Tokenizer, texts: list[str]) -> Iterator[np.ndarray]:
    """One text per call, so that a task stays on its own core."""
    for text in texts:
        yield np.array(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4"
        )
