"""Near-duplicate detection using SimHash fingerprints and Golay-code join keys.

A fingerprint is split into three segments. If two fingerprints differ in at most three bits, then
either one segment is equal and another differs in at most one bit, or all three differ in one bit.
Each of these seven cases has an LSH table of join keys. An equal segment contributes its bits to
the key, and a nearly equal one contributes the indices of nearby Golay codewords. The resulting
keys have 33 to 36 bits, so there are few false-positive candidates and no false negatives.
"""

from functools import partial, reduce
from itertools import permutations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmark.llm import golay
from wattmark.llm.batches import with_batch_columns
from wattmark.llm.columns import text_join_key, unique_column_name
from wattmark.llm.components import component_roots
from wattmark.operators.joins import join_lookup
from wattmark.scratch import held, staged

HASH_SEED = 42
SHINGLE_BATCH_SIZE = 2**15
# (bit offset, width) of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Each segment's role in the join keys of the indexed side. The probe side swaps "home" and "near".
LSH_TABLES = (*permutations(("bits", "home", "nothing")), ("home", "near", "home"))


def with_simhash(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add `fingerprint`, a long holding the strict bitwise majority of the text's shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `shingle_words` words is a single shingle, and a text without words has fingerprint zero.
    """

    def compute_fingerprint(text: str) -> bytes:
        words = text.encode().lower().split()
        shingles = map(
            b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).tobytes()

    def fingerprint_batch(texts: pa.Array) -> list[np.ndarray]:
        return [
            np.frombuffer(
                b"".join(map(compute_fingerprint, texts.to_pylist())), ">i8"
            ).astype(np.int64)
        ]

    return with_batch_columns(docs, fingerprint_batch, "fingerprint long")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the `doc_id`, `fingerprint` and `component_id` of each row.

    Fingerprints within Hamming distance `max_distance` are connected. A component's id is its
    smallest `doc_id`, or null if all of them are null. Null texts and texts without words are
    matched like any others. Duplicate rows are preserved, and other columns are ignored.
    """
    members, representatives = _cluster_documents(docs, shingle_words, max_distance)
    return join_lookup(members, representatives, ["root"]).select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, with all its columns.

    Null ids sort last, and ties are broken by a hash of the text. Among rows with the same id and
    text, an arbitrary one is kept.
    """
    _, representatives = _cluster_documents(docs, shingle_words, max_distance)
    key_col = unique_column_name(docs, "leader")
    # Match the key types exactly so that dropDuplicates can reuse the join's shuffle.
    join_key = text_join_key().cast(representatives.schema["leader"].dataType)
    matched = docs.withColumn(key_col, join_key).join(
        representatives.select("leader").toDF(key_col), key_col
    )
    return matched.dropDuplicates([key_col]).drop(key_col)


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's (key, fingerprint, root) and each root's representative key, `leader`."""
    keyed = docs.select(text_join_key().alias("key"), "text")
    fingerprints = staged(with_simhash(keyed, shingle_words).drop("text"))
    with held(_decoded(fingerprints.select("fingerprint").distinct())) as decoded:
        roots = component_roots(_join_similar_pairs(decoded, max_distance))
    members = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = staged(members.withColumn("root", F.coalesce("root", "fingerprint")))
    min_member = F.min(F.struct(F.col("key.doc_id").isNull(), "key"))
    return members, members.groupBy("root").agg(min_member.key.alias("leader"))


def find_similar_pairs(
    fingerprints: DataFrame, max_distance: int = 3, rows_per_salt: int = 256
) -> DataFrame:
    """Return distinct `fingerprint` pairs `low` < `high` within Hamming distance `max_distance`."""
    decoded = staged(_decoded(fingerprints.select("fingerprint").dropna().distinct()))
    return _join_similar_pairs(decoded, max_distance, rows_per_salt)


def _decoded(fingerprints: DataFrame) -> DataFrame:
    """Add `near`, the indices of the nearby Golay codewords for each segment."""
    patterns = golay.error_patterns()

    @F.arrow_udf("array<long>")
    def find_codewords(segments: pa.Array) -> pa.Array:
        return golay.nearby_codewords(segments.to_numpy(), patterns)

    return fingerprints.withColumn(
        "near", F.array(*map(find_codewords, _split_segments(F.col("fingerprint"))))
    )


def _join_similar_pairs(
    decoded: DataFrame, max_distance: int, rows_per_salt: int = 256
) -> DataFrame:
    """Self-join on the LSH keys, checking the Hamming distance within the join.

    Skewed keys are salted to spread dense clusters over many tasks. The indexed side is split into
    groups of about `rows_per_salt` rows, and the probe side is replicated for every salt value.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("Three segments guarantee a match only up to a distance of 3")
    indexed = decoded.select(
        F.col("fingerprint").alias("low"),
        _explode_join_keys(lists="near").alias("bucket"),
    )
    probes = decoded.select(
        F.col("fingerprint").alias("high"),
        _explode_join_keys(lists="home").alias("bucket"),
    )
    salt_counts = indexed.groupBy("bucket").agg(
        F.ceil(F.count("*") / rows_per_salt).alias("tiles")
    )
    skewed_buckets = staged(salt_counts.filter("tiles > 1"))
    n_salts = F.coalesce("tiles", F.lit(1))
    indexed = indexed.join(skewed_buckets, "bucket", "left").select(
        "bucket", "low", F.pmod(F.xxhash64("low"), n_salts).alias("tile")
    )
    probes = probes.join(skewed_buckets, "bucket", "left").select(
        "bucket", "high", F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("tile")
    )
    diff_bits = F.col("low").bitwiseXOR(F.col("high"))
    return (
        indexed.join(probes, ["bucket", "tile"])
        .filter(
            (F.col("low") < F.col("high")) & (F.bit_count(diff_bits) <= max_distance)
        )
        .filter(F.col("bucket") % len(LSH_TABLES) == _first_matching_table(diff_bits))
        .select("low", "high")
    )


def _split_segments(bits: Column) -> list[Column]:
    return [
        F.shiftrightunsigned(bits, offset).bitwiseAND(2**width - 1)
        for offset, width in SEGMENTS
    ]


def _explode_join_keys(lists: str) -> Column:
    """Explode a fingerprint into join keys. Segments with role `lists` use all nearby codewords."""

    def extend_keys(keys: Column, part: tuple[Column, int]) -> Column:
        values, radix = part
        return F.flatten(
            F.transform(
                keys, lambda key: F.transform(values, lambda v: key * radix + v)
            )
        )

    def build_table_keys(table_id: int, roles: tuple[str, ...]) -> Column:
        parts = []
        for i, (role, bits) in enumerate(
            zip(roles, _split_segments(F.col("fingerprint")))
        ):
            codewords = F.col("near")[i]
            if role == "bits":
                parts.append((F.array(bits), 2**golay.WORD_BITS))
            elif role != "nothing":
                parts.append(
                    (
                        codewords if role == lists else F.array(codewords[0]),
                        2**golay.INDEX_BITS,
                    )
                )
        parts.append((F.array(F.lit(table_id)), len(LSH_TABLES)))
        return reduce(extend_keys, parts[1:], parts[0][0])

    return F.explode(
        F.concat(*(build_table_keys(*table) for table in enumerate(LSH_TABLES)))
    )


def _first_matching_table(diff_bits: Column) -> Column:
    """Return the first LSH table guaranteed to contain a pair, used to emit each pair only once."""
    distances = [F.bit_count(segment) for segment in _split_segments(diff_bits)]
    max_errors = {"bits": 0, "home": 1, "near": 1, "nothing": 3}
    all_of = partial(reduce, lambda a, b: a & b)
    return F.coalesce(
        *(
            F.when(
                all_of(
                    distance <= max_errors[role]
                    for role, distance in zip(roles, distances)
                ),
                table_id,
            )
            for table_id, roles in enumerate(LSH_TABLES)
        )
    )
