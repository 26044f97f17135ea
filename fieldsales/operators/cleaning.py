"""Cleaning raw invoice lines into the typed sales table, and its audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsales.config import NULL_TOKENS, RAW_COLUMNS
from fieldsales.functions import parsing as P
from fieldsales.schema import CLEAN_COLUMNS

TEXT_COLUMNS = {
    "store_id": "store_id",
    "store_name": "store_name",
    "salesperson_code": "salesperson_code",
    "salesperson_name": "salesperson_name",
    "region": "region",
    "regional_manager": "regional_manager",
    "check_in_time": "store_checkin_time",
    "check_out_time": "store_checkout_time",
    "invoice_no": "invoice_no",
    "product": "product",
}
MEASURE_COLUMNS = ("qty", "rate", "line_total", "invoice_total")


def _typed_columns() -> dict:
    d = P.parse_sale_date("invoice_date")
    cols = {name: P.present(raw) for name, raw in TEXT_COLUMNS.items()}
    cols.update({
        "sale_date": d,
        "call_minutes": P.parse_call_minutes("avg_call_duration"),
        "store_latitude": P.parse_coordinate("store_latitude"),
        "store_longitude": P.parse_coordinate("store_longitude"),
        "visit_frequency": P.parse_visit_count("visit_frequency"),
        "qty": P.coerce_number("qty"),
        "rate": P.coerce_money("rate"),
        "line_total": P.coerce_money("line_total"),
        "invoice_total": P.coerce_money("invoice_total"),
    })
    cols.update(P.calendar_columns(F.col("sale_date")))
    return cols


def clean_invoice_lines(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed, cleaned sales: one row per raw line with a date, store and product.

    Text columns keep their raw text (missing becomes null); measures, dates,
    call lengths, visit counts and coordinates are parsed. Repeated rows stay.
    ``keep`` names extra columns (such as an upload's file id) carried through.
    """
    cols = _typed_columns()
    typed = raw.select(
        *[F.col(k) for k in keep],
        *[cols[c].alias(c) for c in CLEAN_COLUMNS if c not in ("year", "quarter", "month", "month_num")],
    )
    kept = typed.where(
        F.col("sale_date").isNotNull() & F.col("store_id").isNotNull() & F.col("product").isNotNull()
    )
    cal = P.calendar_columns(F.col("sale_date"))
    return kept.select(*[F.col(k) for k in keep], *[
        cal[c].alias(c) if c in cal else F.col(c) for c in CLEAN_COLUMNS
    ])


def cleaning_rejects(raw: DataFrame) -> DataFrame:
    """Raw lines that cleaning drops, each with the first reason that applies."""
    reason = (
        F.when(P.parse_sale_date("invoice_date").isNull(), F.lit("bad_date"))
        .when(P.is_missing("store_id"), F.lit("missing_store"))
        .when(P.is_missing("product"), F.lit("missing_product"))
    )
    return (
        raw.select(*RAW_COLUMNS, reason.alias("reject_reason"))
        .where(F.col("reject_reason").isNotNull())
    )


def parse_sale_dates(raw: DataFrame) -> DataFrame:
    """Each distinct raw invoice date text and the date it denotes."""
    return raw.select("invoice_date").distinct().select(
        "invoice_date", P.parse_sale_date("invoice_date").alias("sale_date")
    )


def coerce_measures(raw: DataFrame) -> DataFrame:
    """Each measure column's distinct raw text and its number (0 when unparseable)."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in MEASURE_COLUMNS
    ]))
    return (
        raw.select(pairs.alias("p")).select("p.column_name", "p.raw").distinct()
        .select("column_name", "raw", P.coerce_number("raw").alias("value"))
    )


def parse_visit_frequency(raw: DataFrame) -> DataFrame:
    """Each distinct visit-frequency text and its number of visits."""
    return raw.select("visit_frequency").distinct().select(
        "visit_frequency", P.parse_visit_count("visit_frequency").alias("visits")
    )


def parse_call_duration(raw: DataFrame) -> DataFrame:
    """Each distinct call-duration text and its length in minutes."""
    return raw.select("avg_call_duration").distinct().select(
        "avg_call_duration", P.parse_call_minutes("avg_call_duration").alias("minutes")
    )


AUDITED = (
    ("invoice_date", lambda c: P.parse_sale_date(c).isNotNull()),
    ("avg_call_duration", P.is_call_minutes),
    ("visit_frequency", P.is_visit_count),
    ("qty", lambda c: P.parse_number(c).isNotNull()),
    ("rate", lambda c: P.parse_money(c).isNotNull()),
    ("line_total", lambda c: P.parse_money(c).isNotNull()),
    ("invoice_total", lambda c: P.parse_money(c).isNotNull()),
    ("store_latitude", lambda c: P.parse_coordinate(c).isNotNull()),
    ("store_longitude", lambda c: P.parse_coordinate(c).isNotNull()),
)


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Per parsed raw column: rows, missing, unparseable and parsed value counts.

    One pass over the raw lines computes every count; the result is unpivoted
    to one row per column.
    """
    aggs = []
    for name, ok in AUDITED:
        missing = P.is_missing(name)
        aggs.append(F.count_if(missing).alias(f"{name}__missing"))
        aggs.append(F.count_if(~missing & F.coalesce(ok(name), F.lit(False))).alias(f"{name}__parsed"))
    wide = raw.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"{name}__missing").alias("missing"),
            F.col(f"{name}__parsed").alias("parsed"),
        )
        for name, _ in AUDITED
    ]))
    return wide.select("rows", rows.alias("r")).select(
        "r.column_name",
        "rows",
        "r.missing",
        (F.col("rows") - F.col("r.missing") - F.col("r.parsed")).alias("unparseable"),
        "r.parsed",
    )


def duplicate_lines(raw: DataFrame) -> DataFrame:
    """Raw lines occurring more than once (nulls equal to nulls), with their copy count."""
    return (
        raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def sql_present(c: str) -> str:
    tokens = ", ".join(f"'{t}'" for t in NULL_TOKENS)
    return f"CASE WHEN {c} IS NULL OR {c} = '' OR {c} IN ({tokens}) THEN NULL ELSE {c} END"


def sql_strip(expr: str) -> str:
    return f"trim({expr}, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))"


def sql_number(c: str, cast: str) -> str:
    t = sql_strip(sql_present(c))
    return f"CASE WHEN regexp_full_match({t}, '{P.DECIMAL_LITERAL[1:-1]}') THEN TRY_CAST({t} AS {cast}) END"


def _sql_part(parts: str, i: int) -> str:
    p = sql_strip(f"{parts}[{i}]")
    return f"CASE WHEN regexp_full_match({p}, '{P.DECIMAL_LITERAL[1:-1]}') THEN TRY_CAST({p} AS DOUBLE) END"


def _sql_minutes_or_null(c: str) -> str:
    t = sql_strip(sql_present(c))
    parts = f"string_split({t}, ':')"
    h, m, s = _sql_part(parts, 1), _sql_part(parts, 2), _sql_part(parts, 3)
    clock = (
        f"CASE WHEN len({parts}) >= 3 THEN 60 * ({h}) + ({m}) + ({s}) / 60 "
        f"ELSE 60 * ({h}) + ({m}) END"
    )
    plain = f"CASE WHEN regexp_full_match({t}, '{P.DECIMAL_LITERAL[1:-1]}') THEN TRY_CAST({t} AS DOUBLE) END"
    return f"CASE WHEN contains({t}, ':') THEN {clock} ELSE {plain} END"


def _sql_minutes(c: str) -> str:
    return f"COALESCE({_sql_minutes_or_null(c)}, 0.0)"


def _sql_visits(c: str) -> str:
    run = f"regexp_extract(COALESCE({sql_present(c)}, ''), '[0-9.]+', 0)"
    return f"COALESCE(CASE WHEN regexp_full_match({run}, '{P.PLAIN_NUMBER[1:-1]}') THEN TRY_CAST({run} AS DOUBLE) END, 0.0)"


def sql_date(c: str) -> str:
    t = sql_strip(sql_present(c))
    dm = P.DAY_FIRST_DATE[1:-1]
    day_first = (
        f"TRY_CAST(regexp_extract({t}, '{dm}', 3) || '-' || lpad(regexp_extract({t}, '{dm}', 2), 2, '0')"
        f" || '-' || lpad(regexp_extract({t}, '{dm}', 1), 2, '0') AS DATE)"
    )
    return (
        f"CASE WHEN regexp_full_match({t}, '{P.ISO_DATE[1:-1]}') THEN TRY_CAST({t} AS DATE) "
        f"WHEN regexp_full_match({t}, '{dm}') THEN {day_first} END"
    )


def _clean_sales_sql() -> str:
    cols = {name: sql_present(raw) for name, raw in TEXT_COLUMNS.items()}
    cols.update({
        "sale_date": sql_date("invoice_date"),
        "call_minutes": _sql_minutes("avg_call_duration"),
        "store_latitude": sql_number("store_latitude", "DOUBLE"),
        "store_longitude": sql_number("store_longitude", "DOUBLE"),
        "visit_frequency": _sql_visits("visit_frequency"),
        "qty": f"COALESCE({sql_number('qty', 'DOUBLE')}, 0.0)",
        "rate": f"COALESCE({sql_number('rate', 'DECIMAL(18,2)')}, 0)::DECIMAL(18,2)",
        "line_total": f"COALESCE({sql_number('line_total', 'DECIMAL(18,2)')}, 0)::DECIMAL(18,2)",
        "invoice_total": f"COALESCE({sql_number('invoice_total', 'DECIMAL(18,2)')}, 0)::DECIMAL(18,2)",
    })
    typed = ",\n       ".join(f"{expr} AS {name}" for name, expr in cols.items())
    out = ", ".join(
        c if c not in ("year", "quarter", "month", "month_num") else {
            "year": "CAST(year(sale_date) AS INTEGER) AS year",
            "quarter": "CAST(year(sale_date) AS VARCHAR) || 'Q' || CAST(quarter(sale_date) AS VARCHAR) AS quarter",
            "month": "strftime(sale_date, '%Y-%m') AS month",
            "month_num": "CAST(month(sale_date) AS INTEGER) AS month_num",
        }[c]
        for c in CLEAN_COLUMNS
    )
    return (
        f"SELECT {out} FROM (SELECT {typed} FROM invoice_lines) "
        "WHERE sale_date IS NOT NULL AND store_id IS NOT NULL AND product IS NOT NULL"
    )


# DuckDB SQL stating what the cleaned sales table holds, over a view named
# invoice_lines; used to test clean_invoice_lines and every analysis built on it.
CLEAN_INVOICE_LINES_SQL = _clean_sales_sql()


def _with_clean(select: str) -> str:
    return f"WITH sales AS ({CLEAN_INVOICE_LINES_SQL})\n{select}"


_RAW_LIST = ", ".join(RAW_COLUMNS)

# Each distinct raw date text and the date it denotes.
PARSE_SALE_DATES_SQL = (
    f"SELECT invoice_date, {sql_date('invoice_date')} AS sale_date "
    "FROM (SELECT DISTINCT invoice_date FROM invoice_lines)"
)

# Each measure column's distinct raw text and its number, 0 when unparseable.
COERCE_MEASURES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, raw, COALESCE({sql_number('raw', 'DOUBLE')}, 0.0) AS value "
    f"FROM (SELECT DISTINCT {c} AS raw FROM invoice_lines)"
    for c in MEASURE_COLUMNS
)

# Each distinct visit-frequency text and its number of visits.
PARSE_VISIT_FREQUENCY_SQL = (
    f"SELECT visit_frequency, {_sql_visits('visit_frequency')} AS visits "
    "FROM (SELECT DISTINCT visit_frequency FROM invoice_lines)"
)

# Each distinct call-duration text and its minutes.
PARSE_CALL_DURATION_SQL = (
    f"SELECT avg_call_duration, {_sql_minutes('avg_call_duration')} AS minutes "
    "FROM (SELECT DISTINCT avg_call_duration FROM invoice_lines)"
)


def _sql_missing(c: str) -> str:
    return f"({sql_present(c)}) IS NULL"


# Raw lines that cleaning drops, with the first reason that applies.
CLEANING_REJECTS_SQL = f"""SELECT {_RAW_LIST}, CASE
    WHEN ({sql_date('invoice_date')}) IS NULL THEN 'bad_date'
    WHEN {_sql_missing('store_id')} THEN 'missing_store'
    WHEN {_sql_missing('product')} THEN 'missing_product' END AS reject_reason
FROM invoice_lines
WHERE ({sql_date('invoice_date')}) IS NULL OR {_sql_missing('store_id')} OR {_sql_missing('product')}"""

_SQL_PARSED = {
    "invoice_date": lambda c: f"({sql_date(c)}) IS NOT NULL",
    "avg_call_duration": lambda c: f"({_sql_minutes_or_null(c)}) IS NOT NULL",
    "visit_frequency": lambda c: (
        f"regexp_full_match(regexp_extract(COALESCE({sql_present(c)}, ''), '[0-9.]+', 0), "
        f"'{P.PLAIN_NUMBER[1:-1]}')"
    ),
    "qty": lambda c: f"({sql_number(c, 'DOUBLE')}) IS NOT NULL",
    "rate": lambda c: f"({sql_number(c, 'DECIMAL(18,2)')}) IS NOT NULL",
    "line_total": lambda c: f"({sql_number(c, 'DECIMAL(18,2)')}) IS NOT NULL",
    "invoice_total": lambda c: f"({sql_number(c, 'DECIMAL(18,2)')}) IS NOT NULL",
    "store_latitude": lambda c: f"({sql_number(c, 'DOUBLE')}) IS NOT NULL",
    "store_longitude": lambda c: f"({sql_number(c, 'DOUBLE')}) IS NOT NULL",
}

# Per parsed raw column: rows, missing, unparseable and parsed counts.
CLEANING_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*)::BIGINT AS rows, "
    f"count(*) FILTER (WHERE {_sql_missing(c)})::BIGINT AS missing, "
    f"(count(*) - count(*) FILTER (WHERE {_sql_missing(c)}) - count(*) FILTER (WHERE NOT {_sql_missing(c)} AND COALESCE({ok(c)}, false)))::BIGINT AS unparseable, "
    f"count(*) FILTER (WHERE NOT {_sql_missing(c)} AND COALESCE({ok(c)}, false))::BIGINT AS parsed "
    "FROM invoice_lines"
    for c, ok in _SQL_PARSED.items()
)

# Raw lines occurring more than once, with their number of copies.
DUPLICATE_LINES_SQL = (
    f"SELECT {_RAW_LIST}, count(*)::BIGINT AS copies FROM invoice_lines "
    f"GROUP BY {_RAW_LIST} HAVING count(*) > 1"
)
