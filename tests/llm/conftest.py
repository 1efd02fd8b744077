"""Small documents that the corpus tests share."""

import os

import pytest

from llm_texts import TEXTS

SCHEMA = "doc_id bigint, text string, shard string, length int"


@pytest.fixture(scope="session")
def docs(spark):
    """Columns beside ``doc_id`` and ``text`` have names that operators use themselves."""
    rows = [(i, text, "x", None) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_dir():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]
