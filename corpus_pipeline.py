"""From raw documents to packed training sequences, in stages that can each be run alone.

Every stage takes ``(spark, docs, data_dir)`` and works on all that the stage before it kept. Its
result is stored before the next one starts, so a run that breaks off has lost one stage at most.
All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm import line_dedup, mixing, packing, quality, simhash
from tabulon.llm.queries import tokenizer_file
from tabulon.session import stage
from tabulon.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, given their source's record."""
    return quality.good_documents(docs)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that a source repeats on many of its pages, and count the characters anew."""
    cut = line_dedup.drop_boilerplate(docs)
    return cut.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else cut


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in at most two bits."""
    return simhash.first_of_groups(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source to its share of the corpus; a row for each time a document is taken."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every piece of every document, and its place in a training sequence."""
    return packing.packed_documents(docs, tokenizer_file(), keep_ids=True)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", cut_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), f"pipeline-{name}")
    return docs
