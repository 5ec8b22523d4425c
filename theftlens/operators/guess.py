"""Proposing a country for models whose brand token is not in the catalog.

Evidence is tried in order, each step an equi-join against the (small) catalog:

1. ``normalized_brand`` - the longest catalog brand that starts the name, both sides
   in Unicode NFC, trimmed, with single spaces and lower case (two-word brands, stray
   spaces, decomposed letters, case).
2. ``damaged_name``     - a catalog name with one ``?`` in place of a letter matches a
   first word of the same length that agrees everywhere else.
3. ``learned``          - a multinomial naive Bayes model over the model words and the
   jurisdictions, trained on every distinct model whose origin is known.

The result carries the method and a confidence: 1.0 for the rules, and for the learned step
the share of models of held-out brands that it gets right.  Where that share does not beat
naming the most common country, the learned step proposes no country.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from theftlens.functions import first_token, model_key
from theftlens.operators.origin import UNKNOWN, with_origin
from theftlens.session import shared_dir

_FOLDS = 5  # one of so many brands is held out to measure the learned step


def rule_guesses(unknown_models: DataFrame, brands: DataFrame) -> DataFrame:
    """``make_model, guessed_country, method`` for the models a catalog rule resolves."""
    catalog = brands.select(model_key("car_brand").alias("_name"), "brand_id",
                            "country_of_origin")
    normalized = unknown_models.select("make_model", model_key("make_model").alias("_text"))
    words = F.split("_text", " ")
    prefixes = normalized.select(
        "make_model", F.explode(F.transform(F.sequence(F.lit(1), F.size(words)),
                                            lambda i: F.array_join(F.slice(words, 1, i), " ")))
        .alias("_prefix"))
    by_prefix = (prefixes.join(catalog, prefixes["_prefix"] == catalog["_name"])
                 .select("make_model", "country_of_origin",
                         F.struct(F.lit(1).alias("step"), (-F.length("_name")).alias("len"),
                                  F.col("brand_id")).alias("_rank")))
    damaged = catalog.where(F.length(F.regexp_replace("_name", r"[^?]", "")) == 1)
    tokens = normalized.select("make_model", F.split("_text", " ")[0].alias("_token"))
    variants = tokens.select(
        "make_model",
        F.explode(F.transform(
            F.sequence(F.lit(1), F.greatest(F.length("_token"), F.lit(1))),
            lambda i: F.overlay(F.col("_token"), F.lit("?"), i, F.lit(1)))).alias("_variant"))
    by_wildcard = (variants.join(damaged, variants["_variant"] == damaged["_name"])
                   .select("make_model", "country_of_origin",
                           F.struct(F.lit(2).alias("step"), F.lit(0).alias("len"),
                                    F.col("brand_id")).alias("_rank")))
    best = by_prefix.unionByName(by_wildcard).groupBy("make_model").agg(
        F.min_by(F.struct("country_of_origin", F.col("_rank.step").alias("step")), "_rank")
        .alias("b"))
    method = F.when(F.col("b.step") == 1, F.lit("normalized_brand")).otherwise(
        F.lit("damaged_name"))
    return best.select("make_model", F.col("b.country_of_origin").alias("guessed_country"),
                       method.alias("method"))


def features(rows: DataFrame) -> DataFrame:
    """``make_model, feature, n``: lower-cased model words after the brand, and the states.

    A model counts once, however many rows list it.
    """
    all_words = F.split(model_key("make_model"), " ")
    words = F.filter(all_words, lambda w, i: i > 0)
    once = F.lit(1).cast("bigint").alias("n")
    word_rows = (rows.select("make_model").distinct()
                 .select("make_model", F.explode(words).alias("w"))
                 .select("make_model", F.concat(F.lit("w:"), "w").alias("feature"), once))
    state_rows = rows.select("make_model", "state").distinct().select(
        "make_model", F.concat(F.lit("s:"), "state").alias("feature"), once)
    return word_rows.unionByName(state_rows).where(F.length("feature") > 2)


def naive_bayes(train: DataFrame, score: DataFrame, countries: list[str]) -> DataFrame:
    """Posterior country of each ``score`` model from ``train`` rows with a known country.

    ``train``: ``make_model, state, country_of_origin`` rows; ``score``: ``make_model,
    state`` rows.  ``countries`` is the (catalog-bounded) list of classes.  Returns
    ``make_model, guessed_country, confidence``.
    """
    labelled = train.groupBy("make_model", "country_of_origin").agg(F.count(F.lit(1)).alias("_rows"))
    model_class = labelled.groupBy("make_model").agg(
        F.max_by("country_of_origin", "_rows").alias("country_of_origin"))
    fx = features(train).join(model_class, "make_model")
    per_class_feature = fx.groupBy("country_of_origin", "feature").agg(F.sum("n").alias("n_cf"))
    vocabulary = fx.select("feature").distinct().agg(F.count(F.lit(1)).alias("v"))
    per_class = (fx.groupBy("country_of_origin").agg(F.sum("n").alias("n_c"))
                 .join(model_class.groupBy("country_of_origin").agg(F.count(F.lit(1)).alias("models")),
                       "country_of_origin"))
    stats = {r.country_of_origin: (r.n_c, r.models) for r in per_class.collect()}
    v = vocabulary.first().v or 1
    classes = [c for c in countries if c in stats]
    total_models = sum(stats[c][1] for c in classes) or 1
    if not classes:
        return score.select("make_model").distinct().select(
            "make_model", F.lit(None).cast("string").alias("guessed_country"),
            F.lit(None).cast("double").alias("confidence"))
    sfx = features(score)
    evidence = (sfx.join(per_class_feature, "feature")
                .groupBy("make_model")
                .pivot("country_of_origin", classes)
                .agg(F.sum(F.col("n") * F.log1p(F.col("n_cf")))))
    totals = sfx.groupBy("make_model").agg(F.sum("n").alias("_t"))
    scored = totals.join(evidence, "make_model", "left")
    scores = [
        (F.lit(math.log(stats[c][1] / total_models)) - F.col("_t") * F.lit(math.log(stats[c][0] + v))
         + F.coalesce(F.col(f"`{c}`"), F.lit(0.0))).alias(f"_s{i}")
        for i, c in enumerate(classes)]
    scored = scored.select("make_model", *scores)
    def greatest(cols):
        return cols[0] if len(cols) == 1 else F.greatest(*cols)

    top = greatest([F.col(f"_s{i}") for i in range(len(classes))])
    norm = sum((F.exp(F.col(f"_s{i}") - top) for i in range(len(classes))), F.lit(0.0))
    best = greatest([F.struct(F.col(f"_s{i}").alias("s"), F.lit(c).alias("c"))
                     for i, c in enumerate(classes)])
    return scored.select("make_model", best.getField("c").alias("guessed_country"),
                         (F.lit(1.0) / norm).alias("confidence"))


def held_out_accuracy(known: DataFrame, countries: list[str]) -> tuple[float, float]:
    """Shares of held-out models that the learned step and the most common country get right.

    A fifth of the brands, chosen by hash, is held out with all of its models.  Both shares
    are 0 if no model is held out or none is left to learn from.
    """
    held = F.pmod(F.xxhash64(F.lower(first_token("make_model"))), F.lit(_FOLDS)) == 0
    train, test = known.where(~held), known.where(held)
    common = (train.select("make_model", "country_of_origin").distinct().groupBy("country_of_origin")
              .count().orderBy(F.desc("count"), "country_of_origin").first())
    if common is None:
        return 0.0, 0.0
    right = F.avg((F.col("guessed_country") == F.col("country_of_origin")).cast("double"))
    usual = F.avg((F.col("country_of_origin") == common.country_of_origin).cast("double"))
    found = (test.select("make_model", "country_of_origin").distinct()
             .join(naive_bayes(train, test, countries), "make_model").agg(right, usual).first())
    return found[0] or 0.0, found[1] or 0.0


def guess_origins(reports: DataFrame, brands: DataFrame, countries: list[str]) -> DataFrame:
    """One row per model whose first-word origin is unknown, with a proposed country."""
    rows = with_origin(reports.where(F.col("make_model").isNotNull())
                       .select("make_model", "state").distinct(), brands)
    shared_dir(reports.sparkSession)
    rows = rows.checkpoint()  # the reports are read once, the steps below use what is distinct
    known = rows.where(F.col("country_of_origin") != UNKNOWN)
    unknown_rows = rows.where(F.col("country_of_origin") == UNKNOWN)
    unknown_models = unknown_rows.select("make_model").distinct()
    rules = rule_guesses(unknown_models, brands).withColumn("confidence", F.lit(1.0))
    rest = unknown_rows.join(rules.select("make_model"), "make_model", "left_anti")
    accuracy, usual = held_out_accuracy(known, countries)
    if accuracy > usual:
        learned = naive_bayes(known, rest, countries).withColumn("confidence", F.lit(accuracy))
    else:
        learned = rest.select("make_model", F.lit(None).cast("string").alias("guessed_country"),
                              F.lit(None).cast("double").alias("confidence")).distinct()
    learned = learned.withColumn("method", F.lit("learned"))
    return (rules.unionByName(learned)
            .join(unknown_models, "make_model", "right")
            .select("make_model", first_token("make_model").alias("brand_token"),
                    "guessed_country", "method", "confidence"))


def alias_candidates(reports: DataFrame, brands: DataFrame) -> DataFrame:
    """Reported brand tokens missing from the catalog that a catalog rule would resolve.

    One row per distinct lower-cased first word of the models whose origin is unknown
    and that ``rule_guesses`` resolves: the catalog country it points to, the method,
    and the report rows and distinct models behind it.
    """
    rows = with_origin(reports.where(F.col("make_model").isNotNull()).select("make_model"),
                       brands).where(F.col("country_of_origin") == UNKNOWN)
    per_model = rows.groupBy("make_model").agg(F.count(F.lit(1)).alias("rows"))
    resolved = rule_guesses(per_model.select("make_model"), brands)
    joined = per_model.join(resolved, "make_model")
    return (joined.groupBy(F.lower(first_token("make_model")).alias("brand_token"),
                           "guessed_country", "method")
            .agg(F.sum("rows").cast("bigint").alias("report_rows"),
                 F.count(F.lit(1)).alias("models")))
