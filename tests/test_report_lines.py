"""Raw report lines with unusual quoting, and answers that are not quite JSON."""
from theftlens.sources import report_csv
from theftlens.streaming import corrections as stream


def test_quotes_and_carriage_returns(spark):
    # made-up lines: a stray quote, very many escaped quotes, two carriage returns, empty fields
    quotes = '"' + '""' * 20_000 + '"'
    lines = ["State,Rank,Make_Model,Model_Year,Thefts", 'Alta,1,Kestrel 8" Bed,2010,5', f"Alta,2,{quotes},2010,5",
             'Alta,3,"a, ""b""",2010,5', "\r\r", "\r", ",,,,", "Alta,4,x,2010", "Alta,5,x,2010,1,2"]
    df = spark.createDataFrame([("r_2010.csv", i + 1, x) for i, x in enumerate(lines)],
                               "file_name string, line_no long, line string")
    got = {r.line_no: (r.outcome, r.make_model) for r in report_csv.classify(df).collect()}
    assert got == {2: ("accepted", 'Kestrel 8" Bed'), 3: ("accepted", '"' * 20_000), 4: ("accepted", 'a, "b"'),
                   5: ("field_count", None), 6: ("blank", None), 7: ("accepted", ""),
                   8: ("field_count", None), 9: ("field_count", None)}


def test_a_half_written_snapshot_is_replaced(spark, tmp_path):
    # made-up reports; a stop left only one of them in the snapshot
    rows = spark.createDataFrame([(i, "A", 1, f"m {i}", 2000, 2010, "1") for i in range(5)],
                                 "report_id long, state string, rank int, make_model string, model_year int, "
                                 "report_year int, thefts string").select(*stream.CORRECTED)
    rows.limit(1).write.parquet(f"{tmp_path}/base")
    stream.store_base(rows, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/base").count() == 5
    stream.store_base(rows.limit(2), str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/base").count() == 5
