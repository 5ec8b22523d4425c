"""Origin guesses on made-up rows, held-out accuracy, and live lookups with a fake service."""

import os

from pyspark.sql import functions as F

from theftlens.operators import guess
from theftlens.plans import origins


def _brands(spark, rows):
    return spark.createDataFrame(rows, "brand_id long, car_brand string, country_of_origin string")


def test_rules(spark):
    # made-up catalog and reports
    brands = _brands(spark, [(1, "Red Wattle", "Lunmarra"), (2, "?KAROV", "Galdora"),
                             (3, "Falkten ", "Dovrek"), (4, "Kestrel", "Arvenia")])
    reports = spark.createDataFrame(
        [(" red wattle Tern", "S1"), ("Šk" + "arov Orbit", "S1"), ("Škarov Drift", "S2"),
         ("falkten Glide", "S1"), ("Kestrel Tern", "S1"), ("Nowhere Tern", "S1")],
        "make_model string, state string")
    got = {r.make_model: (r.guessed_country, r.method)
           for r in guess.guess_origins(reports, brands, ["Arvenia", "Dovrek", "Galdora",
                                                          "Lunmarra"]).collect()}
    assert got[" red wattle Tern"] == ("Lunmarra", "normalized_brand")
    assert got["Škarov Orbit"] == ("Galdora", "damaged_name")
    assert got["Škarov Drift"] == ("Galdora", "damaged_name")
    assert got["falkten Glide"] == ("Dovrek", "normalized_brand")
    assert "Kestrel Tern" not in got
    assert got["Nowhere Tern"][1] == "learned"


def test_learned_held_out_accuracy(spark):
    # made-up training data: each country's models share a word and a jurisdiction
    rows = []
    countries = ["Xland", "Yland", "Zland"]
    for ci, c in enumerate(countries):
        for b in range(4):
            for m in range(3):
                for r in range(5):
                    rows.append((f"B{ci}{b} w{ci} m{m}", f"state{ci}", c))
    train = spark.createDataFrame([r for r in rows if not r[0].startswith(("B03", "B13", "B23"))],
                                  "make_model string, state string, country_of_origin string")
    held = spark.createDataFrame([r for r in rows if r[0].startswith(("B03", "B13", "B23"))],
                                 "make_model string, state string, country_of_origin string")
    scored = guess.naive_bayes(train, held.select("make_model", "state"), countries)
    truth = held.select("make_model", "country_of_origin").distinct()
    joined = scored.join(truth, "make_model")
    accuracy = joined.where(F.col("guessed_country") == F.col("country_of_origin")).count() / joined.count()
    assert accuracy >= 0.9
    assert joined.where((F.col("confidence") <= 0) | (F.col("confidence") > 1.0000001)).count() == 0


def test_learned_confidence_is_held_out_accuracy(spark):
    # made-up catalog and reports: a model's second word tells its country, or nothing does
    countries = ["Xland", "Yland", "Zland"]
    brands = _brands(spark, [(i, f"Brand{i}", countries[i % 3]) for i in range(60)])
    signal = [(f"Brand{i} w{i % 3} m{m}", f"state{i % 3}") for i in range(60) for m in range(3)]
    noise = [(f"Brand{i} same m{m}", "state") for i in range(60) for m in range(3)]
    for rows, word, useful in ((signal, "w1", True), (noise, "same", False)):
        reports = spark.createDataFrame([*rows, *rows[:50], (f"Nobrand {word} m1", "state1")],
                                        "make_model string, state string")
        known = reports.join(brands, F.split("make_model", " ")[0] == F.col("car_brand"))
        accuracy, usual = guess.held_out_accuracy(known, countries)
        got = guess.guess_origins(reports, brands, countries).collect()
        assert [r.make_model for r in got] == [f"Nobrand {word} m1"]
        assert (accuracy > usual) == useful
        assert (got[0].guessed_country, got[0].confidence) == (("Yland", accuracy) if useful else (None, None))


def test_guess_covers_every_unknown_model(spark, sf001):
    unknown = {r.make_model for r in origins.model_origin_enrichment(spark, sf001)
               .where("country_of_origin = 'Unknown'").collect()}
    got = origins.origin_guess_for_unknown(spark, sf001).collect()
    assert {r.make_model for r in got} == unknown
    assert len(got) == len(unknown)


def test_alias_candidates_cover_only_unknown_tokens(spark, sf001):
    unknown = {r.brand_token.lower() for r in origins.unknown_origin_models(spark, sf001).collect()}
    got = origins.catalog_alias_candidates(spark, sf001).collect()
    assert got
    assert {r.brand_token for r in got} <= unknown
    assert {r.method for r in got} <= {"normalized_brand", "damaged_name"}
    total = origins.unknown_origin_models(spark, sf001).agg(F.sum("report_rows")).first()[0]
    assert sum(r.report_rows for r in got) <= total
