"""Lenient parsing of the extract's numeric text fields.

Every source field arrives as text.  These column expressions turn it into
numbers with one fixed rule each, independent of the session's ANSI setting,
so a bad value becomes NULL instead of failing the job.  They are built from
Spark's own functions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional sign, digits, optional fraction ('.5' and '5.' pass).
INTEGER_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
# Decimal text in plain or exponent notation.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# Exact type for money and usage sums: 20 integer and 10 fraction digits per
# value, which a SUM widens to 38 digits, so totals cannot overflow.
AMOUNT_TYPE = "decimal(30,10)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """The text with leading and trailing spaces removed."""
    return F.trim(_col(c))


def is_integer_text(c) -> Column:
    """True when the trimmed text follows the integer rule's shape."""
    return trimmed(c).rlike(INTEGER_TEXT)


def lenient_int(c) -> Column:
    """Integer part of the text, truncated toward zero, as INT.

    ``' 28.7 '`` gives 28, ``'-2.9'`` gives -2, ``'.5'`` gives 0.  Other text,
    blanks, NULL and values outside the 32-bit range give NULL.  Text that
    follows the rule is cut at its point; a part without digits ('', '+',
    '-', from '.5' or '-.5') is zero.
    """
    t = trimmed(c)
    whole = F.substring_index(t, ".", 1)
    value = F.coalesce(whole.try_cast("int"), F.when(F.length(whole) <= 1, F.lit(0)))
    return F.when(t.rlike(INTEGER_TEXT), value)


def has_fraction(c) -> Column:
    """True when integer-rule text carries a non-zero fraction."""
    return trimmed(c).rlike(r"[.][0-9]*[1-9]")


def is_decimal_text(c) -> Column:
    """True when the trimmed text is a plain or exponent decimal."""
    return trimmed(c).rlike(DECIMAL_TEXT)


def decimal_amount(c) -> Column:
    """Exact decimal value of the text; blank, 'NaN' and other text are NULL."""
    t = trimmed(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(AMOUNT_TYPE))


def lenient_double(c) -> Column:
    """Double value of the text; 'NaN' gives NaN, other non-numbers NULL."""
    t = trimmed(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double")).when(
        t == "NaN", F.lit(float("nan"))
    )


def month_key(c) -> Column:
    """A date as its 'yyyyMM' partition key."""
    return F.date_format(_col(c), "yyyyMM")


def month_of_key(c) -> Column:
    """First day of the month named by 'yyyyMM' text; NULL when malformed."""
    t = _col(c)
    return F.when(t.rlike(r"^[0-9]{6}$"), F.try_to_date(t, "yyyyMM"))


def lenient_date(c) -> Column:
    """The date of trimmed 'yyyy-MM-dd' text; other text and days that don't exist are NULL."""
    t = trimmed(c)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(t, "yyyy-MM-dd"))


def month_index(c) -> Column:
    """Months since year 0 of a date, for whole-month differences."""
    d = _col(c)
    return F.year(d) * 12 + F.month(d)


def is_unidentified_region(c, trim: bool = False) -> Column:
    """True when a region name reads 'unidentified' in any case.

    NULL names give NULL, so a filter on the negation drops them as well.
    """
    name = F.lower(_col(c))
    if trim:
        name = F.trim(name)
    return name == "unidentified"


def usable_code(c) -> Column:
    """True for a code that is present and not the '-' placeholder."""
    return _col(c).isNotNull() & (_col(c) != "-")


def as_double(c) -> Column:
    return _col(c).cast("double")


def row_digest(*columns: str) -> Column:
    """SHA-256 of the named columns.  It is taken over JSON, which leaves NULL
    fields out, so a NULL and an empty text differ."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))
