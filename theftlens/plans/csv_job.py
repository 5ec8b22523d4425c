"""The whole run over headed CSV files, as a report team delivers them.

The inputs are three CSV files (or folders of them): the report (``State, Rank,
Make_Model, Model_Year, Thefts`` in any order and case), the corrections with the same
columns, and the brand catalog (``Car_Brand, Country_of_Origin``).  Every column is read
as text and bound by name.  The merge key is every report column except the rank and
the count, so extra key columns (a report year, say) take part automatically.  The
outputs are those of ``theftlens.plans.jobs.run``, with the corrected table written
under the input's own column names.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from theftlens.functions import lenient_int
from theftlens.operators import merge as m
from theftlens.operators import origin
from theftlens.plans.jobs import rankings, write_origin_exports, write_rankings
from theftlens.session import new_run_dir
from theftlens.sources import sinks
from theftlens.sources.tables import read_csvs

log = logging.getLogger(__name__)

REPORT_NAMES = {"state": "state", "rank": "rank", "make_model": "make_model",
                "model_year": "model_year", "thefts": "thefts"}
BRAND_NAMES = {"car_brand": "car_brand", "country_of_origin": "country_of_origin"}
VALUES = ["rank", "thefts"]
NUMBERS = ["rank", "model_year", "thefts"]


def _rename(df: DataFrame, required: dict[str, str], what: str) -> tuple[DataFrame, dict]:
    """Lower-case, trimmed column names; fail when a required one is missing."""
    original = {c.strip().lstrip("﻿").lower(): c for c in df.columns}
    missing = [n for n in required if n not in original]
    if missing:
        raise ValueError(f"{what} is missing columns {missing}; it has {df.columns}")
    renamed = df.select(*[F.col(f"`{c}`").alias(n) for n, c in original.items()])
    return renamed, original


def run_csv(spark: SparkSession, reports_path: str, corrections_path: str, brands_path: str,
            output_dir: str | None = None, mode: str = m.UPSERT,
            replace_origin: bool = False) -> DataFrame:
    """Correct, cast, enrich, rank and export CSV inputs; return the corrected table.

    Counts and years are read leniently after the merge, so a malformed correction
    replaces a good value and reads as NULL.
    """
    out = output_dir or new_run_dir(spark, f"csv_job_{mode}")
    if not replace_origin and sinks.exists(spark, f"{out}/model_origin"):
        raise FileExistsError(f"{out}/model_origin exists; nothing was written")
    raw_reports, raw_fixes, raw_brands = read_csvs(spark, [reports_path, corrections_path,
                                                          brands_path])
    reports, names = _rename(raw_reports, REPORT_NAMES, "report")
    fixes, _ = _rename(raw_fixes, REPORT_NAMES, "corrections")
    brands, _ = _rename(raw_brands, BRAND_NAMES, "brand catalog")
    keys = [c for c in reports.columns if c not in VALUES]
    merged = m.merge(reports, fixes, keys, VALUES, mode)
    typed = merged.select(*[lenient_int(c).alias(c) if c in NUMBERS else F.col(c)
                            for c in reports.columns])
    fixed = sinks.stage(typed, f"{out}/_corrected")
    sinks.write_csv(fixed.select(*[F.col(c).alias(names[c]) for c in fixed.columns]),
                    f"{out}/corrected")
    catalog = brands.withColumn("brand_id", F.monotonically_increasing_id())
    origins = sinks.stage(origin.model_origin(fixed, catalog), f"{out}/_model_origin")
    write_origin_exports(origins, out, replace=replace_origin)
    write_rankings(rankings(fixed, origins, stage_dir=f"{out}/_ranking_sets"), out)
    log.info("CSV job (%s) written to %s", mode, out)
    return fixed
