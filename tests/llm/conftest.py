import os

import pytest


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture
def docs(spark):
    """Build a table of documents from (id, text) pairs."""
    return lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
