"""Raw CSV ingest: parsing rules on made-up lines and consistency on the tables."""

import pytest
from pyspark.sql import functions as F

from theftlens.plans import ingest
from theftlens.sources import report_csv


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_rules_on_made_up_lines(spark):
    rows = [  # made-up report files
        ("r_2019.csv", 1, "﻿Make_Model, STATE ,Thefts,Rank,Model_Year\r"),
        ("r_2019.csv", 2, '"Kestrel Tern, Sport",North Shire,12.7,1,2015\r'),
        ("r_2019.csv", 3, ""),
        ("r_2019.csv", 4, "\r"),
        ("r_2019.csv", 5, "A,B,C,D"),
        ("r_2019.csv", 6, "A,B,unknown,1,2000"),
        ("r_2019.csv", 7, 'Say ""hi"",B,,, '),
        ("r_2019.csv", 7, 'Say ""hi"",B,,, '),
        ("r_2019.csv", 8, '"Say ""hi""",B,,,'),
        ("r_2019.csv", 9, "A,B,3000000000,1,2000"),
        ("bad_2020.csv", 1, "State,Rank,Make_Model,Model_Year"),
        ("bad_2020.csv", 2, "x,1,y,2000,5"),
        ("late_2021.csv", 3, "x,1,y,2000,5"),
    ]
    c = {(r.file_name, r.line_no): r for r in report_csv.classify(_lines(spark, rows)).collect()}
    assert c[("r_2019.csv", 2)].outcome == "accepted"
    r = c[("r_2019.csv", 2)]
    assert (r.make_model, r.state, r.thefts, r.rank, r.model_year, r.report_year) == (
        "Kestrel Tern, Sport", "North Shire", 12, 1, 2015, 2019)
    assert c[("r_2019.csv", 3)].outcome == "blank"
    assert c[("r_2019.csv", 4)].outcome == "blank"
    assert c[("r_2019.csv", 5)].outcome == "field_count"
    assert c[("r_2019.csv", 6)].outcome == "bad_number"
    assert c[("r_2019.csv", 7)].outcome == "bad_number"  # ' ' is not empty
    r8 = c[("r_2019.csv", 8)]
    assert r8.outcome == "accepted" and r8.make_model == 'Say "hi"' and r8.thefts is None
    assert c[("r_2019.csv", 9)].outcome == "bad_number"
    assert c[("bad_2020.csv", 2)].outcome == "bad_header"
    assert c[("late_2021.csv", 3)].outcome == "bad_header"
    assert len(c) == 10


def test_summary_accounts_for_every_line(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/report_csv_lines.parquet")
    typed = ingest.report_csv_ingest(spark, sf001, str(tmp_path / "out"))
    summary = ingest.report_file_quarantine_summary(spark, sf001)
    totals = summary.agg(*[F.sum(c).alias(c) for c in summary.columns[1:]]).first()
    distinct_lines = lines.dropDuplicates(["file_name", "line_no"]).where("line_no <> 1").count()
    assert sum(totals) == distinct_lines
    assert typed.count() == totals.accepted_lines
    assert typed.select("file_name", "line_no").distinct().count() == typed.count()
    quarantined = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert quarantined.count() == totals.field_count + totals.bad_header + totals.bad_number


def test_report_typed_load(spark, sf001, tmp_path):
    from tests.conftest import assert_same_bag
    out = str(tmp_path / "typed")
    table = ingest.report_typed_load(spark, sf001, out)
    assert_same_bag(table, ingest.REPORT_TYPED_LOAD_SQL, sf001)
    dups = spark.read.parquet(f"{out}/duplicate_keys")
    assert dups.where("rows < 2").count() == 0


def _python_ingest(rows):
    """Plain-Python statement of the ingest rules, for comparison."""
    import csv
    import re
    lenient = re.compile(r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$")

    def as_int(text):
        m = lenient.match(text)
        if not m:
            return None
        v = int(m.group(1))
        return v if -2**31 <= v < 2**31 else None

    lines = {}
    for f, n, line in rows:
        lines[(f, n)] = line
    headers = {}
    for (f, n), line in lines.items():
        if n == 1:
            names = [x.strip().lower() for x in line.lstrip("﻿").removesuffix("\r").split(",")]
            headers[f] = names
    wanted = ["state", "rank", "make_model", "model_year", "thefts"]
    out, reasons = {}, {}
    for (f, n), line in lines.items():
        if n == 1:
            continue
        body = line.removesuffix("\r")
        if body == "":
            continue
        names = headers.get(f)
        if names is None or any(w not in names for w in wanted):
            reasons[(f, n)] = "bad_header"
            continue
        fields = next(csv.reader([body]))
        if len(fields) != 5:
            reasons[(f, n)] = "field_count"
            continue
        value = {w: fields[names.index(w)] for w in wanted}
        if any(value[w] != "" and as_int(value[w]) is None for w in ("rank", "model_year", "thefts")):
            reasons[(f, n)] = "bad_number"
            continue
        year = re.search(r"([0-9]{4})\.csv$", f)
        out[(f, n)] = (value["state"], as_int(value["rank"]) if value["rank"] else None,
                       value["make_model"], as_int(value["model_year"]) if value["model_year"] else None,
                       as_int(value["thefts"]) if value["thefts"] else None,
                       int(year.group(1)) if year else None)
    return out, reasons


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ingest_matches_plain_python(spark, request, which):
    data_dir = request.getfixturevalue(which)
    lines = spark.read.parquet(f"{data_dir}/report_csv_lines.parquet")
    expected, expected_reasons = _python_ingest(
        [(r.file_name, r.line_no, r.line) for r in lines.collect()])
    classified = report_csv.classify(lines)
    got = {(r.file_name, r.line_no): (r.state, r.rank, r.make_model, r.model_year, r.thefts,
                                      r.report_year)
           for r in report_csv.typed_rows(classified).collect()}
    reasons = {(r.file_name, r.line_no): r.reason
               for r in report_csv.quarantine(classified).collect()}
    assert reasons == expected_reasons
    assert got == expected
