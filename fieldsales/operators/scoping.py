"""Narrowing cleaned sales by period lists and by the viewer's role."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsales.config import ROLE_MANAGEMENT, ROLE_REGIONAL, ROLE_SALES, ROLES
from fieldsales.operators.cleaning import CLEAN_INVOICE_LINES_SQL


class ScopeError(ValueError):
    """An unknown role, or a role that needs an identity without one."""


def time_filter(
    sales: DataFrame,
    years: Sequence[int] = (),
    quarters: Sequence[str] = (),
    months: Sequence[int] = (),
) -> DataFrame:
    """Keep rows whose year, quarter and month number are in the lists; an empty list keeps all."""
    cond = F.lit(True)
    if years:
        cond = cond & F.col("year").isin(*[int(y) for y in years])
    if quarters:
        cond = cond & F.col("quarter").isin(*[str(q) for q in quarters])
    if months:
        cond = cond & F.col("month_num").isin(*[int(m) for m in months])
    return sales.where(cond) if (years or quarters or months) else sales


def role_filter(sales: DataFrame, role: str = ROLE_MANAGEMENT, identity: str | None = None) -> DataFrame:
    """Rows a role may see: everything, one manager's rows, or one salesperson's rows.

    Identities compare as exact text. This is a row filter, not a security
    boundary; an unknown role or a missing identity raises :class:`ScopeError`.
    """
    if role not in ROLES:
        raise ScopeError(f"unknown role {role!r}; expected one of {', '.join(ROLES)}")
    if role == ROLE_MANAGEMENT:
        return sales
    if identity is None:
        raise ScopeError(f"role {role!r} needs an identity")
    column = "regional_manager" if role == ROLE_REGIONAL else "salesperson_name"
    return sales.where(F.col(column) == F.lit(identity))


def scoped_sales(
    sales: DataFrame,
    years: Sequence[int] = (),
    quarters: Sequence[str] = (),
    months: Sequence[int] = (),
    role: str = ROLE_MANAGEMENT,
    identity: str | None = None,
) -> DataFrame:
    """Time filters first, then the role scope, as every report applies them."""
    return role_filter(time_filter(sales, years, quarters, months), role, identity)


def filter_values(sales: DataFrame) -> DataFrame:
    """Values offered for filtering: (facet, value) for years, quarters, months, people, regions."""
    facets = {
        "year": F.col("year").cast("string"),
        "quarter": F.col("quarter"),
        "month_num": F.col("month_num").cast("string"),
        "regional_manager": F.col("regional_manager"),
        "salesperson_name": F.col("salesperson_name"),
        "region": F.col("region"),
    }
    pairs = F.explode(F.array(*[
        F.struct(F.lit(k).alias("facet"), v.alias("value")) for k, v in facets.items()
    ]))
    return (
        sales.select(pairs.alias("p")).select("p.facet", "p.value")
        .where(F.col("value").isNotNull())
        .distinct()
    )


# Values offered for filtering (DuckDB, over invoice_lines).
FILTER_VALUES_SQL = f"""WITH sales AS ({CLEAN_INVOICE_LINES_SQL})
SELECT DISTINCT facet, value FROM (
  SELECT 'year' AS facet, CAST(year AS VARCHAR) AS value FROM sales
  UNION ALL SELECT 'quarter', quarter FROM sales
  UNION ALL SELECT 'month_num', CAST(month_num AS VARCHAR) FROM sales
  UNION ALL SELECT 'regional_manager', regional_manager FROM sales
  UNION ALL SELECT 'salesperson_name', salesperson_name FROM sales
  UNION ALL SELECT 'region', region FROM sales)
WHERE value IS NOT NULL"""

# All cleaned sales: the default scope (DuckDB, over invoice_lines).
SCOPED_SALES_SQL = CLEAN_INVOICE_LINES_SQL


__all__ = ["ScopeError", "time_filter", "role_filter", "scoped_sales", "filter_values", "ROLE_SALES"]
