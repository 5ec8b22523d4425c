"""CSV sinks.

White space is never trimmed on write, so text survives a round trip as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _writer(df: DataFrame, header: bool, mode: str):
    return (df.write.mode(mode).option("header", header).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False))


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "overwrite") -> None:
    """Write a table as CSV, by default with a header, replacing earlier output."""
    _writer(df, header, mode).csv(path)


def write_ranked(df: DataFrame, path: str, order_by: Sequence[str], header: bool = False,
                 mode: str = "overwrite") -> None:
    """Write a small ranking as one headerless file, rows in rank order."""
    _writer(df.repartition(1).sortWithinPartitions(*order_by), header, mode).csv(path)


def write_clustered(df: DataFrame, path: str, key: str, header: bool = True,
                    replace: bool = False) -> None:
    """Write CSV so that all rows of one ``key`` value sit in the same file.

    The key column is kept.  An existing target is refused unless ``replace`` is set.
    """
    _writer(df.repartition(key), header, "overwrite" if replace else "errorifexists").csv(path)


# Marker for NULL in split exports, so that NULL and the empty string both survive.
NULL_MARKER = "\x1aNULL"


def write_split(df: DataFrame, path: str, key: str, header: bool = False,
                mode: str = "overwrite") -> None:
    """Write one dataset per ``key`` value, the value held in the folder name only.

    Folder names are escaped by Spark, so values with spaces, slashes or non-ASCII
    letters survive; a NULL value gets Spark's default partition folder.  Every field is
    quoted and NULL is written as a marker that begins with a control character, so a one-column
    row never becomes a blank line.  Rows are brought together by key first, so a value gets one
    file, or a few when it has very many rows.
    """
    (_writer(df.hint("rebalance", F.col(key)), header, mode).option("quoteAll", True).option("nullValue", NULL_MARKER)
     .partitionBy(key).csv(path))


def read_split(spark: SparkSession, path: str, key: str, row_schema: StructType,
               header: bool = False) -> DataFrame:
    """Read back what ``write_split`` wrote, restoring ``key`` (as text) from the folders."""
    schema = StructType(list(row_schema.fields)).add(key, "string")
    return (spark.read.schema(schema).option("header", header).option("basePath", path)
            .option("multiLine", True).option("nullValue", NULL_MARKER).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path)
            .select(*row_schema.fieldNames(), F.col(key)))


def write_lists(df: DataFrame, path: str, key: str, order_by: Sequence[str]) -> None:
    """Write one headed CSV file per ``key`` value, rows in order, replacing the lists of an earlier run.

    The key stands in the folder name only.  Meant for lists that people read, so each must fit a file.
    """
    _writer(df.repartition(key).sortWithinPartitions(key, *order_by), True, "overwrite").partitionBy(key).csv(path)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet at ``path`` and return the stored table.

    Later actions read the stored files instead of recomputing ``df``, and a lost
    executor costs a re-read; ``path`` should be on storage every executor can reach.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is at ``path``, on any storage that Spark reads."""
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def has_rows(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table with rows is at ``path``."""
    try:
        return not spark.read.parquet(path).isEmpty()
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
