"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from strata.functions.text import (
    brace_wrapped,
    ascii_digits,
    int_or_null,
    split_keep_inner,
    utc_date_of_millis,
    utc_date_of_timestamp,
)

__all__ = [
    "brace_wrapped",
    "ascii_digits",
    "int_or_null",
    "split_keep_inner",
    "utc_date_of_millis",
    "utc_date_of_timestamp",
]
