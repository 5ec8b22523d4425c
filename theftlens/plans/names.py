"""One name for all spellings of a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from theftlens.functions import model_key
from theftlens.plans.sql_parts import folded_text_sql
from theftlens.session import new_run_dir
from theftlens.sources import sinks
from theftlens.sources.tables import read_table


def model_names(reports: DataFrame) -> DataFrame:
    """Each distinct ``make_model`` with its ``model_name``, the spelling that most rows have.

    Spellings belong together when only case, white space or Unicode form differ.  Copies of a row
    count once; ties go to the lower spelling.  Rows are counted per spelling first, so only
    distinct names are folded and compared.
    """
    rows = (reports.where("make_model is not null").select("make_model", "report_id").distinct()
            .groupBy("make_model").agg(F.count(F.lit(1)).alias("rows")))
    spelled = rows.withColumn("key", model_key("make_model"))
    best = spelled.groupBy("key").agg(F.min(F.struct(-F.col("rows"), "make_model"))["make_model"].alias("model_name"))
    return spelled.join(best, "key").select("make_model", "model_name")


def with_model_names(reports: DataFrame, names: DataFrame) -> DataFrame:
    """``reports`` with each model's one name in place of its spelling; NULL stays NULL."""
    return (reports.join(names.withColumnRenamed("make_model", "_spelling"),
                         F.col("make_model") == F.col("_spelling"), "left")
            .select(*[F.col("model_name").alias(c) if c == "make_model" else F.col(c) for c in reports.columns]))


def model_name_unification(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The one name of every spelling of a model; the reports are rewritten with it.

    Writes ``names/`` and ``reports/`` under ``output_dir``, a new run folder by default.
    """
    out = output_dir or new_run_dir(spark, "model_name_unification")
    reports = read_table(spark, data_dir, "theft_reports")
    names = sinks.stage(model_names(reports), f"{out}/names")
    sinks.stage(with_model_names(reports, names), f"{out}/reports")
    return names


MODEL_NAME_UNIFICATION_SQL = f"""
WITH s AS (SELECT make_model, {folded_text_sql('make_model')} AS key, count(DISTINCT report_id) AS n
           FROM theft_reports WHERE make_model IS NOT NULL GROUP BY 1)
SELECT make_model, first_value(make_model) OVER (PARTITION BY key ORDER BY n DESC, make_model) AS model_name
FROM s"""
