"""The corpus pipeline: from raw documents to packed training sequences.

Each stage is a function of (spark, docs, data_dir) and sees all documents that the stage before it
kept. run() writes every stage's result as Parquet in the shared folder and reads it back for the next,
so a lost executor costs no more than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlens.llm.bpe import read_vocabulary, tokenizer_file
from airlens.llm.exact_dedup import drop_equal_texts
from airlens.llm.language import keep_identified, train
from airlens.llm.near_dedup import drop_near_duplicates
from airlens.llm.packing import pack_documents
from airlens.llm.quality import keep_quality_documents
from airlens.session import new_run_dir
from airlens.sources.tables import read_table, write_and_reload


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those of which no language covers half."""
    return keep_identified(docs, train(docs))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop short, repetitive and outlying documents."""
    return keep_quality_documents(docs)


def remove_equal_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_equal_texts(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs, read_vocabulary(tokenizer_file()))


STAGES = [
    ("language identification", identify_language),
    ("quality rules", apply_quality_rules),
    ("exact deduplication", remove_equal_texts),
    ("near-duplicate removal", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the packed pieces."""
    out_dir = new_run_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for n, (_, stage) in enumerate(STAGES):
        docs = write_and_reload(spark, stage(spark, docs, data_dir), f"{out_dir}/{n}")
    return docs
