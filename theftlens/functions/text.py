"""Text and key expressions.

Everything here is a native Spark expression, so it stays inside whole-stage code
generation, except ``model_key``, which needs Unicode normalisation and runs as an
Arrow-batched pandas UDF; callers apply it to distinct values only.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Lenient integer rule: surrounding white space, an optional sign, ASCII digits and an
# optional '.' with any number of digits after it; group 1 is the whole-number part.
LENIENT_INT_PATTERN = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: str | Column) -> Column:
    """Read text as a 32-bit integer: ' 7 ' -> 7, '12.7' -> 12, '12.' -> 12, '+15' -> 15.

    Anything that does not fit the pattern, and whole parts beyond 32 bits, give NULL.
    """
    return F.regexp_extract(_col(c), LENIENT_INT_PATTERN, 1).try_cast("int")


def trim_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (not only the space character)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def cast_failure_reason(c: str | Column) -> Column:
    """Why a non-null text fails ``lenient_int``: 'empty', 'out_of_range' or 'not_a_number'.

    NULL when the text is NULL or reads as an integer.
    """
    text = _col(c)
    return (F.when(text.isNull() | lenient_int(text).isNotNull(), F.lit(None).cast("string"))
            .when(trim_ws(text) == "", F.lit("empty"))
            .when(text.rlike(LENIENT_INT_PATTERN), F.lit("out_of_range"))
            .otherwise(F.lit("not_a_number")))


def first_token(c: str | Column) -> Column:
    """Text before the first space: the whole value without one, '' when it starts with one."""
    return F.substring_index(_col(c), " ", 1)


def fold(c: str | Column) -> Column:
    """Case folding used for catalog matching: lower case, nothing trimmed."""
    return F.lower(_col(c))


def key_label(cols: Sequence[str | Column], sep: str = "_") -> Column:
    """Joined label of key values, NULLs skipped, numbers written as decimal digits."""
    return F.concat_ws(sep, *[_col(c).cast("string") for c in cols])


def null_safe_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition: every key column equal, or NULL on both sides."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def _normalise_model(s: pd.Series) -> pd.Series:
    def one(v):
        if v is None:
            return None
        return " ".join(unicodedata.normalize("NFC", v).split()).lower()
    return s.map(one)


_model_key_udf = F.pandas_udf(_normalise_model, StringType())


def model_key(c: str | Column) -> Column:
    """NFC form, trimmed, white-space runs made one space, lower case."""
    return _model_key_udf(_col(c))
