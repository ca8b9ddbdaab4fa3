"""Column expressions shared by the jobs: lenient parsing and month keys."""

from rxflow.functions.parsing import (
    AMOUNT_TYPE,
    as_double,
    decimal_amount,
    has_fraction,
    is_decimal_text,
    is_integer_text,
    is_unidentified_region,
    lenient_date,
    lenient_double,
    lenient_int,
    month_index,
    month_key,
    month_of_key,
    row_digest,
    trimmed,
    usable_code,
)

__all__ = [
    "AMOUNT_TYPE",
    "as_double",
    "decimal_amount",
    "has_fraction",
    "is_decimal_text",
    "is_integer_text",
    "is_unidentified_region",
    "lenient_date",
    "lenient_double",
    "lenient_int",
    "month_index",
    "month_key",
    "month_of_key",
    "row_digest",
    "trimmed",
    "usable_code",
]
