"""The CSV-to-CSV run on small made-up files."""

import glob

import pytest

from theftlens.plans.csv_job import run_csv


def _write(path, text):
    path.write_text(text)
    return str(path)


@pytest.mark.parametrize("mode,rows", [("upsert", 5), ("update", 4)])
def test_csv_run(spark, tmp_path, mode, rows):
    # made-up report, corrections and catalog files
    reports = _write(tmp_path / "report.csv",
                     "State,Rank,Make_Model,Model_Year,Thefts\n"
                     "Alta,1,Kestrel Tern,2014,100\nAlta,2,okaru Drift,2012,50\n"
                     "Bexa,1,Kestrel Tern,2014,70\nBexa,2,Nowhere Glide,2010,1\n")
    fixes = _write(tmp_path / "fixes.csv",
                   "State,Rank,Make_Model,Model_Year,Thefts\n"
                   "Alta,,Kestrel Tern,2014,3000\nBexa,,Nowhere Glide,2010,oops\n"
                   "Cora,1,Kestrel Vista,2015,9\n")
    brands = _write(tmp_path / "cars.csv",
                    "Car_Brand,Country_of_Origin\nKestrel,Arvenia\nOkaru,Belmora\nokaru,Arvenia\n")
    out = str(tmp_path / "out")
    fixed = run_csv(spark, reports, fixes, brands, out, mode=mode)
    got = {(r.state, r.make_model): r.thefts for r in fixed.collect()}
    assert len(got) == rows
    assert got[("Alta", "Kestrel Tern")] == 3000
    assert got[("Bexa", "Nowhere Glide")] is None
    assert (("Cora", "Kestrel Vista") in got) == (mode == "upsert")
    header = open(glob.glob(f"{out}/corrected/part-*.csv")[0]).readline().strip()
    assert header == "State,Rank,Make_Model,Model_Year,Thefts"
    top = open(glob.glob(f"{out}/rankings/top_models/part-*.csv")[0]).read().splitlines()
    assert top[0].startswith("1,Kestrel Tern,")
    origins = {r.make_model: r.country_of_origin
               for r in spark.read.option("header", True).csv(f"{out}/model_origin").collect()}
    assert origins["okaru Drift"] == "Belmora"
    assert origins["Nowhere Glide"] == "Unknown"


def test_missing_column_fails(spark, tmp_path):
    reports = _write(tmp_path / "r.csv", "State,Rank,Make_Model,Model_Year\nA,1,B,2000\n")
    brands = _write(tmp_path / "b.csv", "Car_Brand,Country_of_Origin\nB,X\n")
    with pytest.raises(ValueError):
        run_csv(spark, reports, reports, brands, str(tmp_path / "o"))
