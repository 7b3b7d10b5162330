"""The operators applied to whole tables: functions of (spark, tables_dir)."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from couponlab.llm import (decontamination, importance, mixing, page_text, piece_encoding, privacy, repeats, simhash, sketches,
                           token_files, toxicity, whitening)
from couponlab.llm.storage import stored
from couponlab.session import work_dir
from couponlab.sources.tables import read_table


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, verbatim or with other values."""
    return decontamination.contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash and near-duplicate component of every document."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), words=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels; the rest is held out."""
    fifth = F.crc32(F.col("doc_id").cast("string")) % 5
    scores = toxicity.toxicity_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"),
                                      usable=fifth != 0)
    return scores.select("doc_id", (fifth == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "neighbours")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    return mixing.mix(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def packed_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from packed files."""
    path = work_dir(spark, "tokens")
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    token_files.write_tokens(read_table(spark, tables_dir, "documents"), definition, 1, path)
    return token_files.read_tokens(spark, path).drop("ids")


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness."""
    found = sketches.fingerprint_edits(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                        sketches.as_text("sketch").alias("fingerprint"),
                        sketches.as_text("edited_sketch").alias("edited_fingerprint"), "near_edited", "near_next")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of 400 bytes that occur elsewhere are removed."""
    found = repeats.remove_repeats(read_table(spark, tables_dir, "documents"), length=400)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data and the words that reveal it in every document."""
    found = privacy.sanitise(read_table(spark, tables_dir, "documents"))

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    counts = {name: count(kind) for kind, name in enumerate(privacy.KINDS)}
    values = F.filter("spans", lambda s: s["kind"] < len(privacy.PATTERNS))
    return found.select("doc_id", *[c.alias(f"n_{k}") for k, c in counts.items()],
                        F.sha2(privacy.as_text(values), 256).alias("base_sha256"), privacy.as_text(F.col("spans")).alias("spans"),
                        F.sha2("sanitised", 256).alias("sanitised_sha256"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return page_text.main_texts(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def whitened_embeddings(spark: SparkSession, tables_dir: str, components: int = 8) -> DataFrame:
    """Every embedding along the first whitening directions, with the share of variance each explains."""
    rows, fitted = whitening.whiten(read_table(spark, tables_dir, "embeddings"), components)
    rows = stored(rows, "whitened")
    found = len(fitted.variances) if fitted else 0
    explained = F.array(*[F.lit(float(v / fitted.total_variance)) for v in fitted.variances]) if found else F.array().cast("array<double>")
    return (rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n if fitted else 0).cast("long").alias("n"),
                    F.col("deviation").try_cast("long").alias("deviation"), "whitened", F.get(explained, F.col("place")).alias("explained"),
                    F.lit(whitening.identity_error(rows, found)).cast("double").alias("identity_error")))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and checksum of every document's SentencePiece ids, and of the text they decode to."""
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    found = piece_encoding.encode_pieces(read_table(spark, tables_dir, "documents"), model)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn so that they resemble the benchmark texts, and the scores of all."""
    return importance.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
