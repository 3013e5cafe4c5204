"""Fixtures for building small corpora. All text in these tests is synthetic."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from wattmark.llm.corpus import SCHEMAS


@pytest.fixture(scope="session")
def documents(frame) -> Callable[..., DataFrame]:
    """Return a factory that builds a documents DataFrame from texts. `ids` defaults to 0..n-1."""

    def create_documents(*texts, ids=None, lang="en", source="web"):
        id_text_pairs = zip(ids or range(len(texts)), texts, strict=True)
        rows = [
            (doc_id, text, lang, source, len(text or ""))
            for doc_id, text in id_text_pairs
        ]
        return frame(SCHEMAS["documents"], *rows)

    return create_documents
