"""Training corpus from raw documents, in five stages.

Toxic documents go, lines that many documents share stay in one of them, one
document of each group of near duplicates stays, documents that hold benchmark
passages go, and the rest is packed into training sequences.  Each stage is
written as Parquet and read again by the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions.workspace import Workspace
from storeledger.llm.decontaminate import drop_contaminated
from storeledger.llm.line_dedup import dedup_lines
from storeledger.llm.packing import pack_documents
from storeledger.llm.queries import held_out
from storeledger.llm.simhash import drop_near_duplicates
from storeledger.llm.toxicity import learn_toxicity, score_toxicity
from storeledger.sources.tables import read_table


def keep_harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learned from the labels doesn't find toxic."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out())
    scored = score_toxicity(docs, learn_toxicity(docs, labels))
    return scored.where("predicted = 0").select(*docs.columns)


def keep_own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with shared lines left in the last one that holds them."""
    return dedup_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents, placed in training sequences."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", keep_harmless),
    ("line dedup", keep_own_lines),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed corpus of the ``documents`` in a folder of tables."""
    work = Workspace(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        before, docs = docs, work.keep(stage(spark, docs, sf_dir))
        work.discard(before)
    return docs
