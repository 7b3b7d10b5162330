"""Corpus pipeline: from raw documents to packed token ids.

Each stage takes (spark, docs, tables_dir), works on all documents that the one
before kept, and returns the next one's input.  ``run`` writes every stage as
Parquet in the shared folder and reads it back.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponlab.llm import decontamination, mixing, simhash, token_files, toxicity
from couponlab.session import materialise, work_dir
from couponlab.sources.tables import read_table


def keyed(docs: DataFrame) -> DataFrame:
    """Documents with column ``_row``, a key for every pair of doc_id and text.

    The stages tell rows apart by it, so a row without doc_id is judged like any
    other, and of texts that share a doc_id each is judged by itself.
    """
    return docs.withColumn("_row", F.xxhash64("doc_id", "text"))


def by_row(rows: DataFrame, *columns: str) -> DataFrame:
    """The key in place of doc_id, and ``columns``, as the operators expect them."""
    return rows.select(F.col("_row").alias("doc_id"), *columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below one half for toxicity; a label counts for every text of its doc_id."""
    rows = keyed(docs)
    labels = by_row(read_table(spark, tables_dir, "labels").join(rows.select("doc_id", "_row").distinct(), "doc_id"), "toxic")
    scores = toxicity.toxicity_scores(by_row(rows, "text"), labels)
    toxic = scores.where("score >= 0.5").select(F.col("doc_id").alias("_row")).distinct()
    return rows.join(toxic, "_row", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id.

    A row without doc_id stays if no other text is like its own, and comes last
    in its group otherwise.  If texts that share a doc_id are near duplicates, a
    hash of the text decides.
    """
    rows = keyed(docs)
    groups = simhash.near_duplicates(by_row(rows, "text"), words=4, distance=4).distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = (rows.select("doc_id", "_row").join(groups.select(F.col("doc_id").alias("_row"), "component_id"), "_row")
            .groupBy("component_id").agg(first.alias("_row")).select("_row"))
    return rows.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = keyed(docs)
    leaks = decontamination.contaminated(by_row(rows, "text"), read_table(spark, tables_dir, "benchmark"))
    return rows.join(leaks.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    rows = docs.withColumn("_id", F.col("doc_id")).withColumn("doc_id", F.xxhash64("doc_id", "text"))
    return mixing.emit(rows, materialise(mixing.mix(rows))).withColumn("doc_id", F.col("_id")).select(docs.columns)


def write_token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, from the packed files: doc_id, start, n_tokens, ids_crc32, ids."""
    path = work_dir(spark, "tokens")
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    token_files.write_tokens(docs, definition, 1, path)
    return token_files.read_tokens(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    folder = work_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
