"""Readable sentences for findings, built from columns with Spark's own formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money(c: Column) -> Column:
    """A number with grouped digits and no decimals (12,345)."""
    return F.format_number(c.cast("double"), 0)


def sentence(*parts: str | Column) -> Column:
    """Concatenate literal text and columns into one sentence."""
    return F.concat(*[F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts])
