"""Fixtures for the edge-case corpora that every operator must handle."""

import os
from pathlib import Path

import pytest

from tests.llm.odd_corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture
def odd_docs(spark):
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_file(request):
    return str(Path(os.environ["TOKENIZER_DIR"], request.param))
