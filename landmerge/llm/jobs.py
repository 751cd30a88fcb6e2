"""Each operator applied to a folder of tables: (spark, tables_folder) -> DataFrame."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landmerge.llm import (
    contamination, line_runs, neighbours, packing, quality, resampling, secrets, sharding, simhash, token_files,
    toxicity, web_archive,
)
from landmerge.llm.labelled import held_out
from landmerge.llm.scratch import Scratch


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    items = packing.token_pieces(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))
    return packing.pack_sequences(items)


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the pattern matches, all spans."""
    docs = _table(spark, folder, "documents")
    found = secrets.find_secrets(docs, secrets.fit_log_ratio(*secrets.labelled_tokens(docs)))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")

    return found.select(
        "doc_id", *[of(kind).alias(f"n_{kind}") for kind in secrets.KINDS[:3]],
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents over 16 shards by key, and where each goes when a 17th is added."""
    placed = sharding.assign_shards(_table(spark, folder, "documents"), sharding.even_tree(16))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def write_and_read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files, and what the files hold for each."""
    scratch = Scratch(spark, "token-files")
    files = f"{scratch.path}/files"
    manifest = token_files.write_token_files(
        _table(spark, folder, "documents"), files, _tokenizer("byte_bpe_50k.json"))
    return token_files.read_token_files(scratch.save(manifest, "manifest"), files)


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, most_bits=2)


def drop_repeated_line_runs(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without later copies of line runs of 30 words or more."""
    return line_runs.drop_repeated_runs(_table(spark, folder, "documents"), least_words=30, removed_column="removed")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = _table(spark, folder, "documents")
    scored = toxicity.score(docs, toxicity.train(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs = _table(spark, folder, "documents")
    model = quality.train(docs, _table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality.quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.3, 1).otherwise(0))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold items of the benchmark, with the item and how much of it."""
    return contamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def find_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return neighbours.nearest(vectors, F.col("vec_id") % 20 == 0)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as an archive of WARC records, and what the archive holds for each."""
    archive = f"{Scratch(spark, 'web-archive').path}/archive"
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    web_archive.write_archive(_table(spark, folder, "pages"), archive, now)
    return web_archive.read_pages(spark, archive).drop("url")


def draw_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """All documents weighted by their likeness to the benchmark's texts, with the twentieth that is drawn."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
