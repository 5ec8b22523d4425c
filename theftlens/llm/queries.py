"""The operators applied to the ``documents`` tables of a data folder."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from theftlens.llm import (
    decontaminate,
    embedding_links,
    line_spread,
    near_duplicates,
    packing,
    secret_scan,
    shards,
    subwords,
    surrogates,
    toxicity,
)
from theftlens.sources.tables import table_path

SHARDS = 40


def table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of a table."""
    return spark.read.parquet(table_path(data_dir, name)).select(*columns)


def fold(key: str, folds: int) -> Column:
    """The fold of a document, from the checksum of its id as text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot in a reproducible shuffle into 40 shards.

    Shards differ by one row at most (``law`` is ``rows``); the row numbers go by document
    id, size and checksum, so the result doesn't depend on how the files are split.
    """
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, data_dir, "documents", "doc_id", "text").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return shards.shard(docs, ["doc_id", "size", "text_crc32"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document belong to passages of benchmark items, and of which."""
    found = decontaminate.find_passages(table(spark, data_dir, "documents", "doc_id", "text"),
                                        table(spark, data_dir, "benchmark", "item_id", "text"))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in sequences of 2048 tokens."""
    return packing.pack(table(spark, data_dir, "documents", "doc_id", "text"),
                        subwords.read_vocabulary())


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the credentials in every document."""
    found = secret_scan.find_secrets(table(spark, data_dir, "documents", "doc_id", "text"))

    def said(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(said(F.filter("secrets", lambda x: x["kind"].isin("assign", "access", "hex"))).cast("binary"),
                               256).alias("base_sha256"), said(F.col("secrets")).alias("spans"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document by a model that never saw the held-out fifth."""
    docs = table(spark, data_dir, "documents", "doc_id", "text")
    labels = table(spark, data_dir, "labels", "doc_id", "toxic").filter(fold("doc_id", 5) != 0)
    scored = toxicity.score(docs, toxicity.train(docs, labels), name="score")
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's links to vectors of its label at a cosine of at least 0.93, and its group."""
    found = embedding_links.embedding_links(spark.read.parquet(table_path(data_dir, "embeddings")), 0.93)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def lines_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that stand on several sites, and how many went."""
    docs = table(spark, data_dir, "documents", "doc_id", "text", "source")
    return line_spread.remove_spread_lines(docs, removed="n_removed").select("doc_id", "n_removed", "text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document, by four-word shingles, and who stays."""
    found = near_duplicates.near_duplicates(table(spark, data_dir, "documents", "doc_id", "text"), 4)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def documents_without_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with surrogates in place of personal data, and how many there are.

    The secret that the surrogates depend on is ``theftlens.surrogates.key``; without it each run
    draws its own, and surrogates of different runs don't match.
    """
    docs = table(spark, data_dir, "documents", "doc_id", "text")
    secret = spark.conf.get("theftlens.surrogates.key", "") or secrets.token_hex(16)
    return surrogates.replace_personal_data(docs, secret).select("doc_id", "n_replaced", "text")
