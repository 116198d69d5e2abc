import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture()
def make_documents(spark):
    """A table of documents (doc_id, text) with an extra column, dealt over several partitions."""

    def make(texts, ids=None):
        rows = [(i, t, "x") for i, t in zip(ids or range(len(texts)), texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(3)

    return make
