"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, and its result is written as Parquet
in the shared folder before the next stage starts, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from theftlens.llm import decontaminate, line_spread, near_duplicates, packing, subwords, toxicity
from theftlens.session import new_run_dir
from theftlens.sources.sinks import exists
from theftlens.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier learned from the ``labels`` table doesn't reject."""
    return toxicity.remove_toxic(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that stand on several sites; the first document keeps them."""
    return line_spread.remove_spread_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.keep_one(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the ``benchmark`` table."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents with their places in training sequences."""
    return packing.pack(docs, subwords.read_vocabulary(), group_rows=5000, keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``.

    Results go to ``folder``, a new run folder by default.  A run that was cut off goes on from its
    last finished stage when it is started again with the same folder.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = folder or new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        if not exists(spark, f"{folder}/{name}/_SUCCESS"):
            stage(spark, docs, sf_dir).write.mode("overwrite").parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
