import os

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, spans string"


@pytest.fixture(scope="session")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, numbered from 0, or from (doc_id, text) pairs, with a column named like a result."""
    def make(texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, None, "made up", None, "own") for i, t in rows], SCHEMA)
    return make


def read(spark, folder):
    """All documents of a folder as (doc_id, text), a missing text as an empty one."""
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return [(r["doc_id"], r["text"] or "") for r in rows]
