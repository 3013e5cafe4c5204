"""Queries that run each operator over a full corpus table with its production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmark.llm import html_extraction, language_id, packing, piece_encoding, simhash
from wattmark.llm.corpus import read_corpus, tokenizer_path
from wattmark.llm.pii_surrogates import replace_personal_data
from wattmark.llm.quality_rules import assess_quality
from wattmark.llm.substring_dedup import remove_repeated_substrings

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
SURROGATE_KEY_SETTING = "spark.wattmark.surrogates.secret"
DEFAULT_SURROGATE_KEY = "public key for trial runs"
NUM_FOLDS = 5


def page_main_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract each page's main text, removing its host's boilerplate."""
    texts = html_extraction.extract_main_text(read_corpus(spark, corpus_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's counts and whether it meets the limits for its language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assessed = assess_quality(read_corpus(spark, corpus_dir, "documents"))
    return assessed.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_signals"
    )


def pseudonymised_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text with PII and secrets replaced by surrogates."""
    replaced = replace_personal_data(
        read_corpus(spark, corpus_dir, "documents"), get_pseudonymisation_key(spark)
    )
    return replaced.select("doc_id", "text", "n_replaced", "replaced_kinds")


def near_duplicate_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate component."""
    groups = simhash.near_duplicate_groups(read_corpus(spark, corpus_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def piece_round_trips(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and hashes of its ids and decoded text."""
    model_path = tokenizer_path(PIECE_MODEL)
    encoded = piece_encoding.encode_texts(
        read_corpus(spark, corpus_dir, "documents"), model_path
    )
    return piece_encoding.decode_ids(encoded, model_path).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    docs = read_corpus(spark, corpus_dir, "documents")
    predictions = language_id.identify_languages(docs, train_language_model(docs))
    held_out = is_held_out().alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "lang_spans")


def repeated_substring_removals(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove repeats of 200+ bytes; return per-document stats and a hash of the remaining bytes."""
    spans = F.col("removed_spans")
    n_removed = F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return remove_repeated_substrings(
        read_corpus(spark, corpus_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2048-token training sequences."""
    return packing.pack_pieces(
        pack_with_checksums(read_corpus(spark, corpus_dir, "documents")).drop("ids")
    )


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Tokenize and split documents into pieces, each with its `ids` and checksum `ids_crc32`."""
    pieces = packing.tokenize_and_split(docs, tokenizer_path(PACKING_TOKENIZER))
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def is_held_out() -> Column:
    """Return whether a document is in the evaluation fold. False for a null `doc_id`."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0, F.lit(False)
    )


def train_language_model(docs: DataFrame) -> language_id.LanguageModel:
    """Train the language identification model on the documents outside the held-out fold."""
    return language_id.train_language_model(docs.filter(~is_held_out()))


def get_pseudonymisation_key(spark: SparkSession) -> str:
    """Return the session's surrogate key. The default is public and allows dictionary attacks."""
    return spark.conf.get(SURROGATE_KEY_SETTING, DEFAULT_SURROGATE_KEY)
