"""Tests for the named queries on the smallest dataset and the pipeline on hand-crafted cases."""

import hashlib
import html
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text
from tests.samples import collect_sorted_rows
from wattmark.llm import queries
from wattmark.llm.corpus import read_corpus, tokenizer_path
from wattmark.scratch import staged


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, small_folder):
    return dict(
        collect_sorted_rows(
            read_corpus(spark, small_folder, "documents"), "doc_id", "text"
        )
    )


def test_extracts_article_text_from_every_page(spark, small_folder):
    pages = dict(
        collect_sorted_rows(
            read_corpus(spark, small_folder, "pages"), "page_id", "html"
        )
    )
    for row in queries.page_main_texts(spark, small_folder).collect():
        article = re.search("(?s)<article>.*</article>", pages.pop(row.page_id))[0]
        expected = " ".join(html.unescape(re.sub("<.*?>", " ", article)).split())
        assert (row.text, row.n_chars) == (expected, len(expected))
    assert not pages


def test_fingerprints_match_reference_simhash_as_16_hex_digits(
    spark, small_folder, texts
):
    actual = collect_sorted_rows(
        queries.near_duplicate_components(spark, small_folder), "doc_id", "fingerprint"
    )
    assert actual == [
        (doc_id, f"{brute_force.simhash(text):016x}") for doc_id, text in texts.items()
    ]


def test_piece_digests_match_sentencepiece(spark, small_folder, texts):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path(queries.PIECE_MODEL)
    )
    encoded = zip(
        texts, tokenizer.encode(list(texts.values()), add_bos=True, add_eos=True)
    )
    assert collect_sorted_rows(queries.piece_round_trips(spark, small_folder)) == [
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4").tobytes()),
            sha256(tokenizer.decode(ids).encode()),
        )
        for doc_id, ids in encoded
    ]


def test_substring_removals_match_brute_force(spark, small_folder, texts):
    expected = []
    for (doc_id, text), spans in zip(
        texts.items(), brute_force.find_repeated_spans([*texts.values()], 200)
    ):
        n_bytes = len(text.encode())
        kept_bytes = brute_force.remove_spans(text, spans)
        expected.append(
            (doc_id, n_bytes, n_bytes - len(kept_bytes), len(spans), sha256(kept_bytes))
        )
    assert (
        collect_sorted_rows(queries.repeated_substring_removals(spark, small_folder))
        == expected
    )


def test_predicts_held_out_languages_without_label_leakage(
    spark, small_folder, tmp_path
):
    docs = read_corpus(spark, small_folder, "documents")
    masked_df = docs.withColumn(
        "lang", F.when(queries.is_held_out(), "hidden").otherwise(docs.lang)
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    rows = (
        queries.predicted_languages(spark, str(tmp_path)).join(docs, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.97


def test_each_stage_handles_its_target_case_and_preserves_clean_documents(
    spark, documents, tmp_path
):
    clean = {n: generate_text(n, 300) for n in range(20)}
    passage = generate_text(50, 60)
    # The email address is fictitious.
    dirty = {
        20: "1 + 1",
        21: clean[0].upper(),
        22: f"ta-{passage}-ne",
        23: f"so {passage} lu ma",
    }
    dirty |= {24: f"{generate_text(51, 40)} jo@example.com", 25: clean[1][:400]}
    docs = source_df = documents(*(clean | dirty).values())
    outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, str(tmp_path)))
        assert (
            docs.schema == source_df.schema
            and docs.filter("n_chars != length(text)").isEmpty()
        )
        outputs[name] = dict(collect_sorted_rows(docs, "doc_id", "text"))

    assert set(clean | dirty) - set(outputs["language_id"]) == {20}
    assert set(outputs["language_id"]) - set(outputs["near_dedup"]) == {21}
    deduped = {1: clean[1][400:], 22: "ta--ne", 23: "so  lu ma", 24: dirty[24]}
    assert outputs["substring_dedup"] == clean | deduped
    assert [
        n for n, text in outputs["pii"].items() if text != outputs["substring_dedup"][n]
    ] == [24]

    packed_df = corpus_pipeline.pack(spark, docs, str(tmp_path))
    source_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path))
    ) == collect_sorted_rows(packed_df)


@pytest.mark.parametrize(
    ("name", "rows_left"),
    [
        ("language_id", 12),
        ("near_dedup", 7),
        ("substring_dedup", 16),
        ("pii", 18),
        ("packing", 18),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, documents, name, rows_left):
    stage = dict(corpus_pipeline.STAGES)[name]
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 200)] * 2
    edge_case_df = documents(*texts, ids=[None] * len(texts), source=None)
    conflicting_cols = ["score", "key", "kept_text", "n_replaced", "length", "ids"]
    edge_case_df = edge_case_df.withColumns(dict.fromkeys(conflicting_cols, F.lit("x")))
    assert stage(spark, edge_case_df, "").count() == rows_left
    assert stage(spark, documents(), "").isEmpty()


def test_language_filter_drops_only_texts_without_letters_when_unlabelled(
    spark, documents
):
    docs = documents("words", "1 + 1", None, lang=None)
    assert collect_sorted_rows(
        corpus_pipeline.keep_identified_languages(spark, docs, ""), "doc_id"
    ) == [(0,)]
