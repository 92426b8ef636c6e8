"""The corpus operators applied to a folder of tables, each to its whole table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsbeam.llm.byte_pairs import token_digests
from opsbeam.llm.decontamination import find_test_items
from opsbeam.llm.languages import fit, identify
from opsbeam.llm.licences import find_licences
from opsbeam.llm.near_copies import group_near_copies
from opsbeam.llm.quality import judge
from opsbeam.llm.secrets import secret_report
from opsbeam.llm.suffix_array import remove_repeated_bytes
from opsbeam.llm.suffix_tree import remove_repeated_words
from opsbeam.llm.url_filter import judge_urls, page_label
from opsbeam.llm.warc import page_records, read_archives, write_archives
from opsbeam.session import checkpoint_dir
from opsbeam.sources.tables import table_path

#: Hosts and paths that are blocked or allowed whatever similar pages are like.
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in a 35-word sequence that occurs elsewhere, and what is left."""
    return remove_repeated_words(_table(spark, data_dir, "documents")).drop("kept")


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document repeat 100 bytes or more of earlier text, and what is left."""
    return remove_repeated_bytes(_table(spark, data_dir, "documents")).drop("kept")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document, and those that its source alone holds."""
    return secret_report(_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with cutoffs fitted to the labelled ones per language."""
    return judge(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")).drop("row_key")


def rank_file() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens each document has, with digests of its ids and of the bytes they decode to."""
    return token_digests(_table(spark, data_dir, "documents"), rank_file())


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, and the one of each to keep."""
    return group_near_copies(_table(spark, data_dir, "documents"), size=3, percent=85).drop("id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by the listed rules or by the record of similar paths."""
    return judge_urls(_table(spark, data_dir, "pages"), URL_RULES, page_label())


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the WARC archives of all pages hold, read back from the files written."""
    path = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(_table(spark, data_dir, "pages"), path)
    return page_records(read_archives(spark, path, payload=False))


def leaked_test_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold the question and answer of which test items."""
    return find_test_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")).drop("row_key")


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licences the documents name."""
    return find_licences(_table(spark, data_dir, "documents"))


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return identify(docs, fit(docs.filter(~held_out)), F.col("doc_id"), held_out.alias("held_out"))
