"""Whole runs on raw files and corrections, made lists, replayed answers and searches by table."""

import csv
import glob

import pytest
from pyspark.sql import functions as F
from theftlens.plans import catalog, corrections, intake
from theftlens.sources.tables import read_table


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


REPORT = "report_id long, state string, rank int, make_model string, model_year int, report_year int, thefts string"
LINE = "file_name string, line_no long, state string, rank int, make_model string, model_year int, thefts int, report_year int"


def test_merging_files_by_hand(spark):
    # made-up stored rows and file rows
    reports = spark.createDataFrame([
        (1, "A", 1, "m", 2000, 2010, "12."), (1, "A", 1, "m", 2000, 2010, "12."), (2, "A", 2, "n", None, 2010, "n/a"),
        (3, "B", 3, "m", 2000, 2010, "5")], REPORT)
    rows = spark.createDataFrame([
        ("b.csv", 2, "A", None, "m", 2000, 20, 2010), ("a.csv", 9, "A", 7, "m", 2000, 99, 2010),
        ("b.csv", 10, "A", None, "n", None, None, 2010), ("b.csv", 11, "N", 4, "new", 2001, 3, 2010),
        ("c.csv", 2, "N", None, "new", 2001, 8, 2010)], LINE)
    merged = intake.merge_files(reports, rows)
    assert sorted(map(str, (tuple(r) for r in merged.collect()))) == sorted(map(str, [
        (1, "A", 7, "m", 2000, 2010, 20), (1, "A", 7, "m", 2000, 2010, 20), (2, "A", 2, "n", None, 2010, None),
        (3, "B", 3, "m", 2000, 2010, 5), (None, "N", 4, "new", 2001, 2010, 8)]))
    assert same_rows(intake.merge_files(merged, rows), merged)
    assert same_rows(intake.merge_files(reports, rows.union(rows).orderBy(F.desc("line_no"))), merged)


def test_merging_whole_files(spark, odd, tmp_path):
    out = str(tmp_path / "run")
    merged = intake.report_files_merge_job(spark, odd, out)
    rows = spark.read.parquet(f"{out}/reports")
    reports = read_table(spark, odd, "theft_reports")
    keys = ["state", "make_model", "model_year", "report_year"]
    new = rows.select(*keys).subtract(reports.select(*keys)).count()
    assert merged.count() == reports.count() + new
    assert same_rows(intake.merge_files(merged, rows), merged)
    assert spark.read.csv(f"{out}/merged", header=True).columns == merged.columns
    assert {r.reason for r in spark.read.parquet(f"{out}/quarantine").collect()} <= {"bad_header", "bad_number", "field_count"}
    assert len(glob.glob(f"{out}/rankings/*")) == 4


def test_near_matches_are_lost_corrections(spark, sf001):
    near = corrections.correction_near_matches(spark, sf001).select("correction_id")
    outcomes = corrections.correction_audit_log(spark, sf001).join(near, "correction_id", "left_semi")
    assert [r.outcome for r in outcomes.select("outcome").distinct().collect()] == ["inserted"]


def test_sound_and_faulty_corrections(spark, odd, tmp_path):
    out = str(tmp_path / "run")
    fixed = intake.correction_intake_job(spark, odd, out)
    given = read_table(spark, odd, "theft_corrections")
    faulty = spark.read.parquet(f"{out}/faulty")
    assert same_rows(faulty.drop("reason"), given.join(faulty, "correction_id", "left_semi"))
    counts = {r.reason: r.corrections for r in spark.read.parquet(f"{out}/reasons").collect()}
    assert sum(counts.values()) == given.count() and set(counts) == {None, "missing_key", "bad_count", "near_match"}
    readable = read_table(spark, odd, "theft_reports").where("try_cast(thefts as int) is not null").select("report_id")
    assert fixed.where("thefts is null").join(readable, "report_id", "left_semi").isEmpty()


def test_lists_in_the_form_of_the_report_files(spark, tmp_path):
    # made-up corrected rows: twelve models, ties and rows without a count or year
    rows = [(None, "A", 9, f"m{k:02}", 2000 + k, 2010, 50 - k // 3) for k in range(12)]
    rows += [(5, "A", 1, "m00", None, 2010, 50), (6, "B", 1, "x", None, 2011, None), (7, "B", 1, "y, z", None, 2011, 4)]
    fixed = spark.createDataFrame(rows, REPORT.replace("thefts string", "thefts int"))
    lists = intake.top_lists(fixed)
    own = [tuple(r)[2:] for r in lists.where("state = 'A'").collect()]
    assert sorted(own, key=lambda r: (r[0], r[1], r[2] or 0)) == [
        (1, "m00", None, 50), (1, "m00", 2000, 50), (1, "m01", 2001, 50), (1, "m02", 2002, 50), (2, "m03", 2003, 49),
        (2, "m04", 2004, 49), (2, "m05", 2005, 49), (3, "m06", 2006, 48), (3, "m07", 2007, 48), (3, "m08", 2008, 48)]
    from theftlens.sources import sinks
    path = str(tmp_path / "lists")
    for part in (lists, lists.where("report_year = 2011")):
        sinks.write_lists(part.withColumnsRenamed(intake.LIST_HEADER), path, "report_year", ["State", "Rank"])
    files = glob.glob(f"{path}/report_year=*/*.csv")
    assert len(files) == 1
    with open(files[0], newline="") as f:
        assert list(csv.reader(f)) == [["State", "Rank", "Make_Model", "Model_Year", "Thefts"], ["B", "1", "y, z", "", "4"]]


def test_search_by_table_is_the_union_of_searches(spark, odd):
    found = catalog.brand_list_search(spark, odd)
    names = [r[0] for r in read_table(spark, odd, "brand_lookups").select(F.lower("brand_query")).distinct().collect()]
    single = None
    for name in names[:60]:
        one = catalog.brand_origin_search(spark, odd, name)
        single = one if single is None else single.union(one)
    expected = {r.brand_id for r in single.collect()}
    some = {r.brand_id for r in found.where(F.lower("car_brand").isin(names[:60])).collect()}
    assert some == expected and found.count() == found.select("brand_id").distinct().count()


def test_new_rows_are_grouped_once(spark, tmp_path):
    log = str(tmp_path / "read")

    def note(text: str) -> str:
        with open(log, "a") as f:
            f.write("x")
        return text

    reports = spark.createDataFrame([(1, "s", 1, "m", 2000, 2001, "5")],
                                    "report_id long, state string, rank int, make_model string, model_year int, report_year int, thefts string")
    rows = spark.range(20).select(
        F.udf(note)(F.lit("s")).alias("state"), F.lit(2).alias("rank"), F.lit("m").alias("make_model"),
        (F.col("id") + 2000).cast("int").alias("model_year"), F.lit(2001).alias("report_year"), F.lit(7).alias("thefts"),
        F.lit("f").alias("file_name"), F.col("id").alias("line_no"))
    merged = intake.merge_files(reports, rows, str(tmp_path / "latest")).collect()
    assert {(r.report_id, r.model_year, r.rank, r.thefts) for r in merged} == {
        (None if y else 1, 2000 + y, 2, 7) for y in range(20)}
    assert len(merged) == len(open(log).read()) == 20
