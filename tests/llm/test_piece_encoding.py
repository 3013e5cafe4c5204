"""Tests for the prefix-table encoder and the decoder, using SentencePiece as the reference."""

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.samples import EDGE_CASE_TEXTS, generate_text
from wattmark.llm.corpus import tokenizer_path
from wattmark.llm.piece_encoding import decode_ids, encode_texts, load_model
from wattmark.llm.queries import PIECE_MODEL

many_examples = settings(max_examples=600, deadline=None, database=None)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def model():
    return load_model(tokenizer_path(PIECE_MODEL))


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


@many_examples
@given(st.text() | st.text("  aeinst.=-\n", max_size=80) | st.text(" ", max_size=70))
def test_encode_matches_sentencepiece(model, library, text):
    assert unpack_token_ids(model.encode(text)) == library.encode(text)


def test_encode_matches_sentencepiece_on_concatenated_pieces(model, library):
    pieces = np.random.default_rng(0).permutation(list(model.ids))
    text = "".join(piece.strip() if n % 5 else piece for n, piece in enumerate(pieces))
    assert unpack_token_ids(model.encode(text)) == library.encode(text)


@many_examples
@given(
    st.lists(
        st.integers(0, 300)
        | st.integers(0, 31_999)
        | st.sampled_from([1, 35, 172, 198, 28705])
    )
)
def test_decode_matches_sentencepiece(model, library, ids):
    assert model.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids)


def test_dataframe_round_trip_handles_edge_case_long_and_duplicate_texts(
    documents, library
):
    texts = [
        *EDGE_CASE_TEXTS,
        "ab" * 100_000,
        " " * 5000,
        generate_text(1, 30_000),
        "one",
    ]
    docs = documents(*texts, ids=[None] * len(texts)).withColumn("ids", F.lit("clash"))
    path = tokenizer_path(PIECE_MODEL)
    rows = decode_ids(encode_texts(docs, path), path).collect()
    assert [row.text for row in rows] == texts
    for row in rows:
        ids = library.encode(row.text or "", add_bos=True, add_eos=True)
        assert (unpack_token_ids(row.ids), row.n_tokens, row.decoded) == (
            ids,
            len(ids),
            library.decode(ids),
        )
    assert encode_texts(documents(), path).isEmpty()
