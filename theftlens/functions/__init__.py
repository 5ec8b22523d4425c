"""Column expressions shared by the operators."""

from theftlens.functions.text import (
    LENIENT_INT_PATTERN,
    cast_failure_reason,
    first_token,
    fold,
    key_label,
    lenient_int,
    model_key,
    null_safe_match,
    trim_ws,
)

__all__ = [
    "LENIENT_INT_PATTERN",
    "cast_failure_reason",
    "first_token",
    "fold",
    "key_label",
    "lenient_int",
    "model_key",
    "null_safe_match",
    "trim_ws",
]
