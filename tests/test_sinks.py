"""CSV sinks: replace, refuse, cluster, rank order, and exact round trips."""

import glob

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from theftlens.sources import sinks
from theftlens.sources.tables import read_csvs


def _df(spark):
    # made-up rows with spaces, commas, quotes and non-ASCII text
    return spark.createDataFrame(
        [(" a ", "X", 3), ("b,c", "Y Z", 1), ('say "hi"', "X", 2), ("Škarov", "Ä/B", 4),
         ('"say ""hi"", x', "X", 5), ("\\N", "X", 6)],
        "name string, key string, n int")


def test_write_csv_replaces_and_keeps_spaces(spark, tmp_path):
    path = str(tmp_path / "t")
    sinks.write_csv(_df(spark), path)
    sinks.write_csv(_df(spark).limit(2), path)
    (back,) = read_csvs(spark, [path])
    assert back.count() == 2
    sinks.write_csv(_df(spark), path)
    (back,) = read_csvs(spark, [path])
    assert sorted(r.name for r in back.collect()) == sorted(r.name for r in _df(spark).collect())


def test_clustered_refuses_existing_target(spark, tmp_path):
    path = str(tmp_path / "c")
    sinks.write_clustered(_df(spark), path, "key")
    with pytest.raises(AnalysisException, match="already exists"):
        sinks.write_clustered(_df(spark), path, "key")
    sinks.write_clustered(_df(spark), path, "key", replace=True)
    (back,) = read_csvs(spark, [path])
    files = back.withColumn("f", F.input_file_name()).groupBy("key").agg(
        F.count_distinct("f").alias("files"))
    assert files.where("files > 1").count() == 0


def test_ranked_file_in_order(spark, tmp_path):
    path = str(tmp_path / "r")
    sinks.write_ranked(_df(spark).repartition(3), path, ["n"])
    files = glob.glob(f"{path}/part-*.csv")
    assert len(files) == 1
    ns = [int(line.rsplit(",", 1)[1]) for line in open(files[0], encoding="utf-8").read().splitlines()]
    assert ns == [1, 2, 3, 4, 5, 6]


def test_split_round_trip(spark, tmp_path):
    path = str(tmp_path / "s")
    df = _df(spark).select("name", "key")
    sinks.write_split(df, path, "key")
    back = sinks.read_split(spark, path, "key", StructType([StructField("name", StringType())]))
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
