"""Batch jobs: returned tables against equivalent SQL, and the files they write."""

import glob
import os

import pytest


def test_split_export_keeps_odd_names(spark, tmp_path):
    from pyspark.sql.types import StringType, StructField, StructType
    from theftlens.sources import sinks
    rows = [("a", "Sou th"), (" b ", "X/Y"), ("", "Ä"), ('q"u,o', "Z"), (None, "Z")]
    df = spark.createDataFrame(rows, "make_model string, country_of_origin string")
    sinks.write_split(df, str(tmp_path / "s"), "country_of_origin")
    back = sinks.read_split(spark, str(tmp_path / "s"), "country_of_origin",
                            StructType([StructField("make_model", StringType())]))
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_position_changes_brute_force(spark):
    from theftlens.operators.rankings import position_changes
    # made-up rankings with a NULL key, a tie in value and entries on one side only
    before = [("m", None, 1, 9), ("m", "a", 2, 7), ("m", "b", 3, 7), ("s", "x", 1, 4)]
    after = [("m", "a", 1, 8), ("m", None, 2, 8), ("m", "c", 3, 5), ("s", "x", 1, 5)]
    schema = "ranking string, group_key string, position int, value long"
    got = sorted(tuple(r) for r in position_changes(
        spark.createDataFrame(before, schema), spark.createDataFrame(after, schema),
        ["ranking", "group_key"], "value").fillna("~", ["group_key"]).collect())
    expected = []
    for r, key, pos, val in before:
        match = [x for x in after if x[:2] == (r, key)]
        pa, va = (match[0][2], match[0][3]) if match else (None, None)
        kind = "left" if not match else ("unchanged" if pa == pos else "moved")
        expected.append((r, key or "~", pos, pa, val, va, kind))
    for r, key, pos, val in after:
        if not [x for x in before if x[:2] == (r, key)]:
            expected.append((r, key or "~", None, pos, None, val, "entered"))
    assert got == sorted(expected)


def test_loads_write_what_they_report(spark, sf001, tmp_path):
    from theftlens.plans import catalog, corrections, ingest
    out = str(tmp_path)
    typed = ingest.report_typed_load(spark, sf001, f"{out}/a")
    nulls = {r.column_name: r.nulls for r in spark.read.parquet(f"{out}/a/null_counts").collect()}
    assert nulls == {c: typed.where(f"{c} is null").count() for c in ingest.REQUIRED}
    fixes = corrections.corrections_typed_load(spark, sf001, f"{out}/b")
    assert spark.read.parquet(f"{out}/b/malformed_counts").first()[0] == fixes.where("thefts_malformed").count() > 0
    flagged = catalog.brand_catalog_load(spark, sf001, f"{out}/c")
    repeated = {r.brand_key for r in spark.read.parquet(f"{out}/c/repeated_names").collect()}
    assert repeated == {r.brand_key for r in flagged.where("not is_first").collect()} != set()
