"""Raw report CSV lines to typed rows, with a quarantine for lines that do not fit.

Each file's first line is its header; it names State, Rank, Make_Model, Model_Year and
Thefts in any order and case.  Data lines are read by Spark's CSV parser (``""`` inside
quotes is a quote, and a quote inside an unquoted field is text) and bound to the names by
position.

Outcome of a data line, first rule that applies:

* ``blank``       - empty after dropping one trailing carriage return (skipped)
* ``bad_header``  - its file's header lacks one of the five names (or is missing)
* ``field_count`` - other than five fields
* ``bad_number``  - rank, model year or thefts is non-empty but not a lenient integer
* ``accepted``    - a typed report row
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from theftlens.functions import lenient_int

COLUMNS = ["state", "rank", "make_model", "model_year", "thefts"]
NUMERIC = ["rank", "model_year", "thefts"]
REASONS = ["field_count", "bad_header", "bad_number"]
_FIELDS = ", ".join(f"f{k} string" for k in range(len(COLUMNS))) + ", misfit string"
_CSV = {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "misfit",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

TYPED_COLUMNS = ["file_name", "line_no", "state", "rank", "make_model", "model_year",
                 "thefts", "report_year"]


def header_lines(lines: DataFrame) -> DataFrame:
    """Per file, the text of its header line: ``file_name, header`` (copies count once)."""
    return (lines.where(F.col("line_no") == 1).groupBy("file_name")
            .agg(F.min("line").alias("header")))


def _positions(header: Column) -> list[Column]:
    text = F.regexp_replace(F.regexp_replace(header, "^\ufeff", ""), r"\r\z", "")
    names = F.transform(F.split(text, ",", -1),
                        lambda n: F.lower(F.regexp_replace(n, r"^\s+|\s+$", "")))
    return [F.coalesce(F.array_position(names, c), F.lit(0)).cast("int") for c in COLUMNS]


def classify_with_header(data: DataFrame) -> DataFrame:
    """Classify data lines that carry their file's header text in column ``header``.

    ``data`` has ``file_name, line_no, line, header`` (``header`` NULL when the file has
    none).  Returns ``file_name, line_no, line, outcome`` and the typed report columns.
    """
    positions = _positions(F.col("header"))
    body = F.regexp_replace("line", r"\r\z", "")
    read = data.select("file_name", "line_no", "line", "header", (body == "").alias("_blank"),
                       F.from_csv(body, F.lit(_FIELDS), _CSV).alias("_csv"))
    # The parser gives NULL for an empty field.
    fields = F.array(*[F.coalesce(f"_csv.f{k}", F.lit("")) for k in range(len(COLUMNS))])
    parsed = read.select(
        "file_name", "line_no", "line", "_blank",
        (F.col("_csv").isNull() | F.col("_csv.misfit").isNotNull()).alias("_misfit"),
        (F.col("header").isNull() | F.greatest(*[p == 0 for p in positions])).alias("_bad_header"),
        *[F.when(p > 0, F.try_element_at(fields, p)).alias(f"_t_{c}")
          for c, p in zip(COLUMNS, positions)])
    bad_number = F.lit(False)
    for c in NUMERIC:
        text = F.col(f"_t_{c}")
        bad_number = bad_number | ((text != "") & lenient_int(text).isNull())
    outcome = (F.when(F.col("_blank"), F.lit("blank"))
               .when(F.col("_bad_header"), F.lit("bad_header"))
               .when(F.col("_misfit"), F.lit("field_count"))
               .when(bad_number, F.lit("bad_number"))
               .otherwise(F.lit("accepted")))
    accepted = outcome == "accepted"
    typed = {c: F.when(accepted, lenient_int(F.col(f"_t_{c}"))) if c in NUMERIC
             else F.when(accepted, F.col(f"_t_{c}")) for c in COLUMNS}
    report_year = F.regexp_extract("file_name", r"([0-9]{4})\.csv$", 1).try_cast("int")
    return parsed.select(
        "file_name", "line_no", "line", outcome.alias("outcome"),
        *[typed[c].alias(c) for c in COLUMNS], report_year.alias("report_year"))


def classify(lines: DataFrame) -> DataFrame:
    """Every distinct data line of ``lines`` with its ``outcome`` and typed values.

    Copies of a (file_name, line_no) count once.  Each data line meets its file's header
    through a join on the file name; the header side has one row per file.
    """
    data = lines.where(F.col("line_no") != 1).dropDuplicates(["file_name", "line_no"])
    return classify_with_header(data.join(header_lines(lines), "file_name", "left"))


def typed_rows(classified: DataFrame) -> DataFrame:
    """Accepted lines as typed report rows."""
    return classified.where(F.col("outcome") == "accepted").select(*TYPED_COLUMNS)


def quarantine(classified: DataFrame) -> DataFrame:
    """Quarantined lines with their reason."""
    return (classified.where(F.col("outcome").isin(*REASONS))
            .select("file_name", "line_no", "line", F.col("outcome").alias("reason")))


def file_summary(classified: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file: accepted, blank and quarantined lines by reason (header not counted).

    Files that hold only a header line still get a row, through their header.
    """
    counts = classified.groupBy("file_name").agg(
        F.count_if(F.col("outcome") == "accepted").alias("accepted_lines"),
        F.count_if(F.col("outcome") == "blank").alias("blank_lines"),
        *[F.count_if(F.col("outcome") == r).alias(r) for r in REASONS])
    zero = F.lit(0).cast("bigint")
    return (counts.join(header_lines(lines).select("file_name"), "file_name", "full")
            .select("file_name", *[F.coalesce(F.col(c), zero).alias(c) for c in
                                   ["accepted_lines", "blank_lines", *REASONS]]))
