"""Makes a training corpus of token ids from raw documents, stage by stage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from opsbeam.llm.byte_pairs import encode_texts
from opsbeam.llm.decontamination import drop_leaks
from opsbeam.llm.near_copies import drop_near_copies
from opsbeam.llm.quality import keep_good
from opsbeam.llm.queries import rank_file
from opsbeam.llm.secrets import redact
from opsbeam.session import checkpoint_dir
from opsbeam.sources.tables import table_path


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with cutoffs fitted to the labelled ones."""
    return keep_good(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without questions and answers of the benchmark."""
    return drop_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def redacted_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with live credentials masked."""
    return redact(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents as token ids."""
    return encode_texts(docs, rank_file())


STAGES = [
    ("quality rules", good_documents),
    ("near copies", distinct_documents),
    ("decontamination", unseen_documents),
    ("secrets", redacted_documents),
    ("token ids", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` of a folder. Each stage's result is stored."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
