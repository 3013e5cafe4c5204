"""Tests for document quality counts, quantile sketches and per-group thresholds."""

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_table
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, uses_python_udf
from tests.samples import collect_sorted_rows
from wattmark import cross_checks
from wattmark.llm import quantile_sketch, queries
from wattmark.llm.corpus import read_corpus
from wattmark.llm.quality_rules import assess_quality, filter_by_quality, with_counts


def test_quality_counts_match_reference_sql(spark, documents, small_folder, tmp_path):
    half_repeated = (
        f"{generate_text(1, 20)} {generate_text(2, 40)} {generate_text(1, 20)}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x\n\nx\n \n \nx\r\n<#>",
        half_repeated,
        generate_text(3, 60_000),
    ]
    texts += [generate_text(4, 49), generate_text(4, 50)]
    docs = documents(*texts, ids=range(-len(texts), 0)).union(
        read_corpus(spark, small_folder, "documents")
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        expected = pa.table(
            connection.sql(cross_checks.statement("document_quality_counts"))
        )
    quality_df = queries.quality_verdicts(spark, str(tmp_path))
    assert_same_table(quality_df.select(expected.column_names), expected)
    assert quality_df.filter("base_failed AND kept").isEmpty() and not uses_python_udf(
        with_counts(docs)
    )


def test_merged_sketches_approximate_exact_quantiles(frame):
    values = np.random.default_rng(0).lognormal(0, 2, 3000)
    df = frame(
        "batch int, x double",
        *((n % 3, x) for n, x in enumerate(values.tolist())),
        (0, None),
    )
    sketches = quantile_sketch.build_sketch(df, ["batch"], F.col("x")).withColumn(
        "all", F.lit(1)
    )
    estimates = quantile_sketch.estimate_quantiles(
        sketches, ["all"], {"low": 0.05, "mid": 0.5, "top": 1}
    )
    exact = np.quantile(values, [0.05, 0.5, 1], method="inverted_cdf")
    assert list(estimates.first()) == pytest.approx([1, 3000, *exact], rel=0.011)


def test_quality_thresholds_vary_by_source(documents):
    def generate_tabular_text(seed):
        return generate_text(seed, 100).replace(" ", "| ")

    outliers = {
        100: generate_tabular_text(100),
        101: generate_text(101, 100).upper(),
        102: generate_text(102, 500).replace(" ", "", 440),
    }
    web_df = documents(
        *(generate_text(n, 100) for n in range(40)),
        *outliers.values(),
        ids=[*range(40), *outliers],
    )
    sheets_df = documents(
        *map(generate_tabular_text, range(30)),
        ids=range(200, 230),
        source="sheets",
        lang=None,
    )
    small_group_df = documents(
        generate_tabular_text(300), generate_text(301, 100), ids=[300, 301], source=None
    )
    quality_df = assess_quality(web_df.union(sheets_df).union(small_group_df))
    failed = dict(
        collect_sorted_rows(quality_df.filter("NOT kept"), "doc_id", "failed_signals")
    )
    assert failed == {
        100: ["symbols"],
        101: ["capitals"],
        102: ["word_length"],
        300: ["symbols"],
    }


def test_filter_preserves_rows_with_null_or_duplicate_ids_and_column_collisions(
    documents,
):
    docs = documents(
        generate_text(1, 80),
        generate_text(1, 80),
        generate_text(2, 80),
        None,
        ids=[1, 1, None, 2],
    )
    docs = docs.withColumns(
        dict.fromkeys(["kept", "row", "limits", "n_words", "signal"], F.lit("own"))
    )
    assert collect_sorted_rows(filter_by_quality(docs)) == collect_sorted_rows(
        docs.filter("text IS NOT NULL")
    )
    assert collect_sorted_rows(assess_quality(docs), "kept") == [
        (False,),
        (True,),
        (True,),
        (True,),
    ]
    assert assess_quality(documents()).isEmpty()
