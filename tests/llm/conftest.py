import os

import pytest


@pytest.fixture(scope="session")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def text_table(spark):
    """Rows of (doc_id, text) as a table, with an extra column."""
    def make(texts, start=0):
        rows = [(start + i, t, "x") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    return make
