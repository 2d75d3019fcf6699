"""The corpus operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions.workspace import fresh_folder
from storeledger.llm import collocations, decontaminate, html_text, licenses, line_dedup, packing, repeats, simhash
from storeledger.llm import token_files, toxicity
from storeledger.sources.tables import read_table


def held_out(doc_id: str = "doc_id"):
    """Documents whose labels are never learned from: crc32 of the id as text leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """A model learned from the labels that are not held out."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out())
    return toxicity.learn_toxicity(read_table(spark, sf_dir, "documents"), labels)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, sf_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def shared_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines each document loses as shared lines, and a digest of the rest."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    kept = line_dedup.dedup_lines(docs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, sf_dir, "documents"))


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Known licence texts and notices in every document."""
    return licenses.scan_licenses(read_table(spark, sf_dir, "documents"), licenses.known_licenses(spark))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    text = html_text.extract_text(read_table(spark, sf_dir, "pages"))
    return text.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items held by documents, with the edits between them."""
    return decontaminate.find_benchmark_items(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = packing.pack_documents(read_table(spark, sf_dir, "documents"), os.environ["TOKENIZER_DIR"])
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages that an earlier one holds."""
    rest = repeats.drop_repeats(read_table(spark, sf_dir, "documents"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where the tokens of every document lie in the token files, and a digest of them, read back from the files."""
    path = fresh_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, sf_dir, "documents"), path, os.environ["TOKENIZER_DIR"], end_id=2)
    tokens = token_files.read_token_files(spark, path)
    n_tokens = (F.length("ids") / 4).cast("long").alias("n_tokens")
    return tokens.select("doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32"))


def collocated_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.find_collocations(read_table(spark, sf_dir, "documents"))
