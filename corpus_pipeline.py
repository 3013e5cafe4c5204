"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, folder) and processes the full output of the previous stage. All
stages except the last return the `documents` schema and drop any extra input columns. Every stage
returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmark.llm import queries
from wattmark.llm.corpus import read_corpus
from wattmark.llm.language_id import identify_languages
from wattmark.llm.packing import assemble_sequences, pack_pieces
from wattmark.llm.pii_surrogates import replace_personal_data
from wattmark.llm.simhash import drop_near_duplicates
from wattmark.llm.substring_dedup import remove_repeated_substrings
from wattmark.scratch import staged, workspace
from wattmark.session import build_session

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Set below 0.5 so that bilingual documents are kept.
MIN_LANGUAGE_SCORE = 0.4


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Filter out documents with no dominant language, such as null text or text with no letters.

    Remaining rows, including duplicates, are unchanged except that a null `lang` is filled with the
    prediction. If there are no labels to train on, only documents with no letters are dropped.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    model = queries.train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    valid_df = identify_languages(docs, model).filter(
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return valid_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        DOCUMENT_COLUMNS
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Drop duplicate rows and near-duplicates, keeping the lowest id in each SimHash cluster."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Remove every occurrence of any repeated substring of at least 200 bytes.

    Documents left with only whitespace after removal are dropped. Documents with nothing removed
    pass through unchanged, even if their text is null or empty.
    """
    has_removals = F.size("removed_spans") > 0
    deduped_df = remove_repeated_substrings(docs.select(DOCUMENT_COLUMNS))
    valid_df = deduped_df.filter(~has_removals | F.col("kept_text").rlike(r"\S"))
    text = F.when(F.col("text").isNotNull(), F.col("kept_text"))
    return _recompute_n_chars(valid_df.withColumn("text", text))


def pseudonymise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace PII and secrets with surrogates, preserving all rows and null values."""
    key = queries.get_pseudonymisation_key(spark)
    return _recompute_n_chars(replace_personal_data(docs.select(DOCUMENT_COLUMNS), key))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Split each document into pieces of token ids and pack them into 2048-token sequences.

    Null or empty text produces only the separator token.
    """
    return pack_pieces(queries.pack_with_checksums(docs))


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("pii", pseudonymise),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, staging each result in the shared folder."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def main() -> None:
    """Write the training sequences of an input folder as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("input", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the sequences")
    args, spark = parser.parse_args(), build_session()
    with workspace(spark):
        assemble_sequences(run(spark, args.input)).write.parquet(args.output)


if __name__ == "__main__":
    main()
