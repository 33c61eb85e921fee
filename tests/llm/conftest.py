import os

import pytest

from marten.session import read_table

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) pairs."""

    def make(rows):
        return spark.createDataFrame([(i, t, None, None, None if t is None else len(t)) for i, t in rows], DOCUMENT)

    return make


@pytest.fixture(scope="session")
def documents(spark, sf_dir):
    return read_table(spark, sf_dir, "documents").toPandas()


@pytest.fixture(scope="session")
def vocabulary():
    return os.environ["TOKENIZER_DIR"]
