"""From raw documents to packed training sequences, in five stages.

Each stage is a function of a session, the documents that the stage before left, and the folder of the
source tables.  Its result is written as Parquet, so a stage can be looked at or started again by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterwise.llm.decontamination import without_leaks
from meterwise.llm.near_duplicates import one_of_each
from meterwise.llm.ordering import stored
from meterwise.llm.packing import pack
from meterwise.llm.personal_data import remove_personal_data
from meterwise.llm.quality import keep_good
from meterwise.llm.textbatch import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality limits and the rules learned from ``labels``."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, compared by five words in a row."""
    return one_of_each(docs, width=5)


def unseen_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of ``benchmark``."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def anonymous_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and what would reveal it replaced."""
    return remove_personal_data(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, and where they stand in training sequences."""
    return pack(docs, with_ids=True)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", unseen_documents),
    ("personal data", anonymous_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the result of each is written to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
