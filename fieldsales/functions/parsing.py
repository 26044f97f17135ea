"""Column expressions that turn the export's text into typed values.

Everything here is a plain Spark column expression, so cleaning never leaves the
JVM. Expressions name each step once: Spark writes one out wherever it is used, and
the JVM no longer compiles a method that has become too long.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldsales.config import NULL_TOKENS
from fieldsales.schema import MONEY

# A decimal literal: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An unsigned number without exponent, as found inside a visit-frequency text.
PLAIN_NUMBER = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Day-first date with an optional time of day that is ignored.
DAY_FIRST_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(\s+[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?$"
ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
# White space stripped from both ends of a value before parsing.
WHITE_SPACE = " \t\n\r\x0b\x0c"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True for null, empty text and the export's null tokens."""
    c = _col(c)
    return c.isNull() | c.isin("", *NULL_TOKENS)


def present(c: str | Column) -> Column:
    """The text itself, or null when it is missing."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def strip(c: str | Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def is_decimal_literal(text: Column) -> Column:
    return F.coalesce(text.rlike(DECIMAL_LITERAL), F.lit(False))


def parse_number(c: str | Column) -> Column:
    """The number a decimal literal denotes, else null."""
    text = strip(present(c))
    return F.when(is_decimal_literal(text), text.try_cast("double"))


def parse_money(c: str | Column) -> Column:
    """Exact money value to the cent, else null."""
    text = strip(present(c))
    return F.when(is_decimal_literal(text), text.try_cast(MONEY))


def coerce_number(c: str | Column) -> Column:
    """Number of a measure column, 0 when missing or unparseable."""
    return F.coalesce(parse_number(c), F.lit(0.0))


def coerce_money(c: str | Column) -> Column:
    return F.coalesce(parse_money(c), F.lit(0).cast(MONEY))


def parse_sale_date(c: str | Column) -> Column:
    """Calendar date of an invoice date text, or null.

    Accepts ``yyyy-MM-dd`` and day-first ``d/M/yyyy`` with an optional time of
    day. Impossible days (31/02/2024) give null.
    """
    text = strip(present(c))
    year_first = F.regexp_replace(text, DAY_FIRST_DATE, "$3-$2-$1")
    return F.try_to_date(F.when(text.rlike(f"{ISO_DATE}|{DAY_FIRST_DATE}"), year_first), "yyyy-M-d")


def parse_visit_count(c: str | Column) -> Column:
    """Visits from the first run of digits and dots; 0 when that run is not a number."""
    text = present(c)
    run = F.regexp_extract(text, r"[0-9.]+", 0)
    return F.coalesce(
        F.when(run.rlike(PLAIN_NUMBER), run.try_cast("double")), F.lit(0.0)
    )


def is_visit_count(c: str | Column) -> Column:
    """Whether the visit text yields a number rather than the 0 default."""
    run = F.regexp_extract(present(c), r"[0-9.]+", 0)
    return F.coalesce(run.rlike(PLAIN_NUMBER), F.lit(False))


def _duration_minutes(c: str | Column) -> Column:
    """Minutes of ``h:m[:s]`` or a plain number; null when unreadable."""
    parts = F.split(strip(present(c)), ":")
    numbers = F.transform(parts, lambda part: F.when(is_decimal_literal(strip(part)), strip(part).try_cast("double")))
    first, minutes, seconds = (F.get(numbers, i) for i in range(3))
    n = F.size(parts)
    return F.when(n >= 3, first * 60 + minutes + seconds / 60).when(n == 2, first * 60 + minutes + F.lit(0.0)).otherwise(first)


def parse_call_minutes(c: str | Column) -> Column:
    """Call length in minutes; 0 when missing or unreadable (``5:30`` is 330)."""
    return F.coalesce(_duration_minutes(c), F.lit(0.0))


def is_call_minutes(c: str | Column) -> Column:
    return _duration_minutes(c).isNotNull()


def parse_coordinate(c: str | Column) -> Column:
    """Decimal degrees, or null when the text is not a decimal literal."""
    return parse_number(c)


def calendar_columns(date: Column) -> dict[str, Column]:
    """Year, quarter (2024Q2), month (2024-05) and month number of a date."""
    return {
        "year": F.year(date),
        "quarter": F.date_format(date, "yyyy'Q'Q"),
        "month": F.date_format(date, "yyyy-MM"),
        "month_num": F.month(date),
    }
