"""One spelling for texts that differ only in case or surrounding white space.

Exports from several systems write ``Milk 1L``, ``milk 1l`` and ``Milk 1L `` for
the same product, which splits its revenue over three groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsales.functions.parsing import strip
from fieldsales.functions.scoped import attach
from fieldsales.operators.cleaning import CLEAN_INVOICE_LINES_SQL, sql_strip
from fieldsales.schema import CLEAN_COLUMNS

NAME_COLUMNS = (
    "store_id", "store_name", "salesperson_code", "salesperson_name", "region", "regional_manager", "product",
)


def respellings(sales: DataFrame, column: str) -> DataFrame:
    """The texts of ``column`` that aren't their variants' commonest spelling, with that spelling.

    Spellings are counted without white space at their ends; of equally common
    ones the smallest counts. Null texts and those of white space only have no variants.
    """
    texts = sales.groupBy(column).agg(F.count(F.lit(1)).alias("_lines")).withColumn("_spelling", strip(column))
    texts = texts.where(F.col("_spelling") != "").withColumn("_variants", F.lower("_spelling"))
    counts = texts.groupBy("_variants", "_spelling").agg(F.sum("_lines").alias("_lines"))
    commonest = F.min(F.struct(-F.col("_lines"), F.col("_spelling").alias("text")))
    best = counts.groupBy("_variants").agg(commonest.alias("_best")).select("_variants", F.col("_best.text").alias("_text"))
    return texts.join(best, "_variants").where(F.col(column) != F.col("_text")).select(column, "_text")


def harmonised_sales(sales: DataFrame, columns: Sequence[str] = NAME_COLUMNS) -> DataFrame:
    """Every cleaned line, its names written in their variants' commonest spelling.

    Each column takes a join of all lines, so an analysis names only the ``columns`` that it reads.
    """
    out = sales
    for column in columns:
        found = attach(out, respellings(sales, column), [column], "left")
        out = found.withColumn(column, F.coalesce("_text", column)).drop("_text")
    return out.select(*CLEAN_COLUMNS)


def _harmonised_sql() -> str:
    spellings = ",\n".join(
        f"{c}_best AS (SELECT variants, spelling FROM (SELECT lower({sql_strip(c)}) AS variants, {sql_strip(c)} AS spelling, "
        f"count(*) AS n FROM sales WHERE {sql_strip(c)} <> '' GROUP BY ALL) "
        "QUALIFY row_number() OVER (PARTITION BY variants ORDER BY n DESC, spelling) = 1)"
        for c in NAME_COLUMNS
    )
    names = ", ".join(f"COALESCE({c}_best.spelling, sales.{c}) AS {c}" for c in NAME_COLUMNS)
    joins = "\n".join(f"LEFT JOIN {c}_best ON {c}_best.variants = lower({sql_strip(f'sales.{c}')})" for c in NAME_COLUMNS)
    return f"WITH sales AS ({CLEAN_INVOICE_LINES_SQL}),\n{spellings}\nSELECT sales.* REPLACE ({names}) FROM sales\n{joins}"


# Cleaned sales with each name in its variants' commonest spelling.
HARMONISED_SALES_SQL = _harmonised_sql()
