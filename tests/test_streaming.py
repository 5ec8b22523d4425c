"""Streaming jobs: same final result as the batch queries, across arrival orders and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from theftlens.plans import corrections, ingest, origins, reports
from theftlens.sources.tables import read_table
from theftlens.streaming import common, corrections as sc, ingest as si, totals as st
from tests.conftest import spark_rows


def _bag(df):
    return sorted(spark_rows(df), key=lambda t: tuple((x is None, str(x)) for x in t))


def _arrivals(spark, data_dir, name, parts, tmp_path, order_col):
    """Split a table into ``parts`` files in reverse order of ``order_col`` (out of order)."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    staged = str(tmp_path / f"{name}_parts")
    (df.withColumn("_part", F.pmod(F.hash(order_col), F.lit(parts)))
     .repartition(parts, "_part").drop("_part").write.parquet(staged))
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    return staged, files


def _feed(spark, staged, files, start, tmp_path, cut, table, compact=None):
    """Deliver the first ``cut`` files, run to the end, stop, deliver the rest, run again."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for f in files[:cut]:
        os.link(os.path.join(staged, f), inbox / f)
    common.run_to_end(start(common.stream_files(spark, str(inbox), table, files_per_trigger=1)))
    if compact:
        compact()
    for f in files[cut:]:
        os.link(os.path.join(staged, f), inbox / f)
    common.run_to_end(start(common.stream_files(spark, str(inbox), table, files_per_trigger=2)))


def test_country_totals_restart(spark, sf001, tmp_path):
    staged, files = _arrivals(spark, sf001, "theft_reports", 5, tmp_path, "report_id")
    out = str(tmp_path / "out")
    brands = read_table(spark, sf001, "car_brands")
    _feed(spark, staged, files, lambda s: st.start_country_totals(s, brands, out), tmp_path, 2,
          "theft_reports", lambda: st.compact_country_totals(spark, out))
    assert _bag(st.read_country_totals(spark, out)) == _bag(origins.country_theft_totals(spark, sf001))


def test_top_models_restart(spark, sf001, tmp_path):
    staged, files = _arrivals(spark, sf001, "theft_reports", 4, tmp_path, "report_id")
    out = str(tmp_path / "out")
    _feed(spark, staged, files, lambda s: st.start_model_totals(s, out), tmp_path, 1, "theft_reports",
          lambda: st.compact_model_totals(spark, out))
    assert _bag(st.read_top_models(spark, out)) == _bag(reports.top_stolen_models(spark, sf001))


def test_corrections_restart(spark, sf001, tmp_path):
    staged, files = _arrivals(spark, sf001, "theft_corrections", 4, tmp_path, "correction_id")
    out = str(tmp_path / "out")
    sc.store_base(read_table(spark, sf001, "theft_reports", corrections.CORRECTED), out)
    _feed(spark, staged, files, lambda s: sc.start_corrections(s, out), tmp_path, 3,
          "theft_corrections", lambda: sc.compact_corrections(spark, out))
    assert _bag(sc.read_corrected(spark, out)) == _bag(corrections.corrections_latest_upsert(spark, sf001))


def test_csv_ingest_restart(spark, sf001, tmp_path):
    staged, files = _arrivals(spark, sf001, "report_csv_lines", 5, tmp_path, "line")
    out = str(tmp_path / "out")
    _feed(spark, staged, files, lambda s: si.start_ingest(s, out), tmp_path, 2, "report_csv_lines")
    batch = str(tmp_path / "batch")
    expected = ingest.report_csv_ingest(spark, sf001, batch)
    assert _bag(si.read_typed(spark, out).select(*expected.columns)) == _bag(expected)
    assert _bag(si.read_quarantine(spark, out)) == _bag(spark.read.parquet(f"{batch}/quarantine"))
    summary = spark.read.parquet(f"{batch}/file_summary")
    counted = si.read_file_counts(spark, out)
    assert _bag(counted) == _bag(summary.join(counted.select("file_name"), "file_name")
                                 .select(*counted.columns))


@pytest.mark.parametrize("fn,batch", [
    (st.stream_country_totals, origins.country_theft_totals),
    (st.stream_top_models, reports.top_stolen_models),
    (sc.corrections_stream_upsert, corrections.corrections_latest_upsert),
    (si.report_csv_stream_ingest, ingest.report_csv_ingest),
])
def test_whole_table_stream(spark, sf0001, fn, batch):
    assert _bag(fn(spark, sf0001)) == _bag(batch(spark, sf0001))


def test_lines_wait_for_a_late_header(spark, tmp_path):
    # made-up report file whose header arrives in a later batch
    rows_a = [("late_2020.csv", 2, "A,1,Kestrel Tern,2019,5"), ("late_2020.csv", 3, ""),
              ("other_2021.csv", 1, "State,Rank,Make_Model,Model_Year,Thefts"),
              ("other_2021.csv", 2, "B,1,Okaru Drift,2020,7")]
    rows_b = [("late_2020.csv", 1, "State,Rank,Make_Model,Model_Year,Thefts"),
              ("late_2020.csv", 4, "A,2,Okaru Drift,2018,x")]
    inbox = tmp_path / "inbox"
    schema = "file_name string, line_no bigint, line string"
    spark.createDataFrame(rows_a, schema).coalesce(1).write.parquet(str(inbox / "a"))
    out = str(tmp_path / "out")
    def files():
        return common.stream_files(spark, str(inbox) + "/*", "report_csv_lines")

    common.run_to_end(si.start_ingest(files(), out))
    pending = {(r.file_name, r.line_no) for r in si.read_pending(spark, out).collect()}
    assert pending == {("late_2020.csv", 2), ("late_2020.csv", 3)}
    assert {r.file_name for r in si.read_typed(spark, out).collect()} == {"other_2021.csv"}
    spark.createDataFrame(rows_b, schema).coalesce(1).write.parquet(str(inbox / "b"))
    common.run_to_end(si.start_ingest(files(), out))
    assert si.read_pending(spark, out).count() == 0
    typed = {(r.file_name, r.line_no) for r in si.read_typed(spark, out).collect()}
    assert typed == {("other_2021.csv", 2), ("late_2020.csv", 2)}
    reasons = {(r.file_name, r.line_no): r.reason for r in si.read_quarantine(spark, out).collect()}
    assert reasons == {("late_2020.csv", 4): "bad_number"}


def test_files_without_a_header_end_in_quarantine(spark, tmp_path):
    # made-up lines of a file whose first line never arrives
    rows = [("lost_2020.csv", 2, "A,1,Kestrel Tern,2019,5"), ("lost_2020.csv", 3, "\r"), ("head_2020.csv", 1, "State")]
    table = tmp_path / "data" / "report_csv_lines.parquet"
    spark.createDataFrame(rows, "file_name string, line_no bigint, line string").coalesce(1).write.parquet(str(table))
    out = str(tmp_path / "out")
    assert si.report_csv_stream_ingest(spark, str(tmp_path / "data"), out).count() == 0
    for _ in range(2):
        assert [(r.line_no, r.reason) for r in si.read_quarantine(spark, out).collect()] == [(2, "bad_header")]
        assert si.read_pending(spark, out).isEmpty()
        si.close_ingest(spark, out)
