"""Table schemas and readers that bind columns by name.

A table is read by name from a data folder (``<data_dir>/<name>.parquet``, a file or a
folder of files).  ``bind`` selects the declared columns by name, whatever their order
in the source, casts them to the declared types and fails on a missing column.  Selecting
only the needed columns lets the Parquet scan prune everything else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {"bigint": LongType(), "int": IntegerType(), "string": StringType(),
          "double": DoubleType(), "timestamp": TimestampType(), "boolean": BooleanType()}


def schema_of(ddl: str) -> StructType:
    """StructType from flat ``name type, ...`` text, usable before a session exists."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


# Declared schemas of the input tables.
REPORTS = schema_of(
    "report_id bigint, state string, rank int, make_model string, model_year int, "
    "thefts string, report_year int, source_file string, loaded_at timestamp")
CORRECTIONS = schema_of(
    "correction_id bigint, state string, rank int, make_model string, model_year int, "
    "report_year int, thefts string, submitted_at timestamp, note string")
BRANDS = schema_of("brand_id bigint, car_brand string, country_of_origin string")
LOOKUPS = schema_of(
    "lookup_id bigint, brand_query string, requested_at timestamp, status_code int, "
    "body string, error string, elapsed_ms double")
CSV_LINES = schema_of("file_name string, line_no bigint, line string")

SCHEMAS = {
    "theft_reports": REPORTS,
    "theft_corrections": CORRECTIONS,
    "car_brands": BRANDS,
    "brand_lookups": LOOKUPS,
    "report_csv_lines": CSV_LINES,
}

# The natural key of a report row.
REPORT_KEY = ["state", "make_model", "model_year", "report_year"]


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def bind(df: DataFrame, schema: StructType, columns: Sequence[str] | None = None) -> DataFrame:
    """Select ``columns`` (default: all of ``schema``) by name with the declared types.

    Names match exactly, else ignoring case.  A missing column raises ``ValueError``.
    """
    wanted = list(columns) if columns is not None else schema.fieldNames()
    by_lower = {c.lower(): c for c in df.columns}
    exprs = []
    for name in wanted:
        source = name if name in df.columns else by_lower.get(name.lower())
        if source is None:
            raise ValueError(f"input is missing column {name!r}; it has {df.columns}")
        dtype = schema[name].dataType
        col = F.col(f"`{source}`")
        current = df.schema[source].dataType
        exprs.append((col if current == dtype else col.cast(dtype)).alias(name))
    return df.select(*exprs)


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``data_dir`` and bind it to its declared schema."""
    return bind(spark.read.parquet(table_path(data_dir, name)), SCHEMAS[name], columns)


def read_csvs(spark: SparkSession, paths: Sequence[str]) -> tuple[DataFrame, ...]:
    """Read headed CSV files as all-text tables, one per path, in argument order.

    Nothing is inferred: every column is a string, named by the header.
    """
    return tuple(
        spark.read.option("header", True).option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"').csv(p)
        for p in paths)
