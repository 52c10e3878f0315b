"""The operators applied to the tables of a data folder; each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.session import scratch_path

from . import decontaminate, jaccard, language, mixing, pii, quality, token_files, topk, toxicity, warc
from .common import held_out, table, tokenizer_file, written


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a 5:2:1 mix of 150% of the corpus takes from each document."""
    return mixing.mix_plan(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id records, read them back and list their places."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(table(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_files.token_offsets(spark, path).select(
        "doc_id", "start", "n_tokens", "ids_crc32", "file", "offset", "length")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with the best window's similarity."""
    return decontaminate.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")).select(
        "doc_id", "item_id", "similarity", "first_word", "windows")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC captures, read them back and describe each payload."""
    path = scratch_path(spark, "warc")
    warc.write_warc(table(spark, data_dir, "pages"), path)
    found = warc.captures(warc.read_warc(spark, path)).select(
        F.regexp_extract(F.get("metadata", F.lit(0))["payload"].cast("string"), r"page-id: (-?\d+)", 1)
        .try_cast("long").alias("page_id"), "record_id", "record_type", "refers_to",
        F.octet_length("payload").cast("long").alias("bytes"), warc.sha1_base32(F.col("payload")).alias("digest"))
    rows = written(found, "captures")
    kept = rows.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("page_id").alias("kept_id"), F.col("bytes").alias("kept_bytes"),
        F.col("digest").alias("kept_digest"))
    return rows.join(kept, "refers_to", "left").select(
        "page_id", F.coalesce("kept_bytes", "bytes").alias("payload_bytes"),
        F.coalesce("kept_digest", "digest").alias("payload_digest"), "record_type", F.col("kept_id").alias("refers_to"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share at least 90% of their three-word shingles."""
    return jaccard.jaccard_components(table(spark, data_dir, "documents"), words=3, percent=90).select(
        "doc_id", "n_shingles", "component_id", "n_links")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    model = language.learn(docs, language.vocabulary(tokenizer_file("piece_bpe_32k.model")))
    return language.predict(docs, model).select(
        "doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    found = quality.score(docs, quality.learn(docs, table(spark, data_dir, "labels")))
    return found.select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "score",
                        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    found = toxicity.score(docs, toxicity.learn(docs, table(spark, data_dir, "labels")))
    return found.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth vector among all others."""
    vectors = written(topk.whole_vectors(table(spark, data_dir, "embeddings")), "whole-vectors")
    return topk.top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of pattern matches, and all spans."""
    docs = table(spark, data_dir, "documents")
    found = pii.find_spans(docs, pii.learn(docs))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["by_pattern"])

    def count(kind):
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, pii.KINDS), F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
