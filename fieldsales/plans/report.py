"""The end-to-end report: clean, scope, analyse and write every table.

The scoped sales are written once as a year-partitioned snapshot and read back,
so every analysis starts from files rather than recomputing the cleaning, and
the lineage of the later jobs stays short.
"""

from __future__ import annotations

import calendar
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldsales.config import DEFAULT_THRESHOLDS, EXPORT_HEADERS, RAW_COLUMNS, ROLE_MANAGEMENT, Thresholds
from fieldsales.functions.scoped import combine
from fieldsales.operators import benchmarks as B
from fieldsales.operators.cleaning import clean_invoice_lines
from fieldsales.operators.cross_sell import cross_sell_findings
from fieldsales.operators.decline import decline_findings
from fieldsales.operators.findings import blank_absent, combined_findings, fill_absent, findings_order
from fieldsales.operators.scoping import role_filter, scoped_sales
from fieldsales.schema import FINDINGS_COLUMNS
from fieldsales.sources import storage
from fieldsales.sources.exports import read_export_folder
from fieldsales.sources.raw import conform_raw, missing_columns, spread

# Report tables in export order: name and the analysis that fills it.
REPORT_TABLES = (
    "Combined", "Period Analysis", "Cross Selling", "Revenue Growth Gaps",
    "Under-Serviced Stores", "High Potential Regions", "Visit Optimisation",
    "Salesperson Productivity",
)


def report_tables(
    sales: DataFrame,
    run_decline: bool = True,
    run_cross_sell: bool = True,
    run_scope: bool = True,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> list[tuple[str, DataFrame]]:
    """The report's candidate tables, in export order, for the enabled analyses."""
    tables: list[tuple[str, DataFrame]] = [
        ("Combined", combined_findings(sales, run_decline, run_cross_sell, thresholds=thresholds)),
    ]
    if run_decline:
        tables.append(("Period Analysis", decline_findings(sales, thresholds=thresholds)))
    if run_cross_sell:
        tables.append(("Cross Selling", cross_sell_findings(sales, thresholds=thresholds)))
    if run_scope:
        scope = B.scope_tables(sales, thresholds=thresholds)
        tables += [
            ("Revenue Growth Gaps", scope["revenue_growth"]),
            ("Under-Serviced Stores", scope["under_serviced"]),
            ("High Potential Regions", scope["high_potential_regions"]),
            ("Visit Optimisation", scope["visit_optimisation"]),
            ("Salesperson Productivity", scope["salesperson_productivity"]),
        ]
    return tables


def report_tables_export(spark: SparkSession, sales: DataFrame, base: str, **switches) -> DataFrame:
    """Write each non-empty report table to its own folder; list (position, table_name, rows)."""
    _, listing = write_report(spark, sales, base, **switches)
    return listing


def _joined(values: Sequence, empty: str = "All") -> str:
    return ", ".join(str(v) for v in sorted(values)) if values else empty


def run_manifest(
    findings: DataFrame,
    sales: DataFrame,
    role: str = ROLE_MANAGEMENT,
    identity: str | None = None,
    years: Sequence[int] = (),
    quarters: Sequence[str] = (),
    months: Sequence[int] = (),
) -> DataFrame:
    """One row describing a report run: who, which periods, findings count and date range."""
    month_names = ", ".join(calendar.month_name[m] for m in sorted(set(int(m) for m in months))) or "All"
    counts = findings.agg(F.count(F.lit(1)).alias("records"))
    dates = sales.agg(F.min("sale_date").alias("first_date"), F.max("sale_date").alias("last_date"))
    return combine([counts, dates], []).select(
        F.lit(role).alias("role"),
        F.lit(identity if identity is not None else "All").alias("identity"),
        F.lit(_joined(sorted(set(int(y) for y in years)))).alias("years"),
        F.lit(_joined(sorted(set(quarters)))).alias("quarters"),
        F.lit(month_names).alias("months"),
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
        "first_date", "last_date",
    )


def digest_orders() -> dict[str, list]:
    """Display order of each table in the digest."""
    return {
        "Combined": findings_order(),
        "Revenue Growth Gaps": [F.col("gap").desc(), F.col("region").asc(), F.col("product").asc()],
        "Under-Serviced Stores": [F.col("est_uplift").desc()] + [F.col(c).asc() for c in B.SERVICE_KEYS],
        "High Potential Regions": [F.col("rev_per_invoice").desc_nulls_last(), F.col("region").asc()],
        "Visit Optimisation": [F.col("visit_gap").desc()] + [F.col(c).asc() for c in B.VISIT_KEYS],
        "Salesperson Productivity": [F.col("productivity_gap").desc()]
        + [F.col(c).asc() for c in B.SALES_KEYS],
    }


def report_digest(sales: DataFrame, rows: int = 50, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """The first ``rows`` rows of the combined findings and of each peer table.

    One row per kept row: table_name, row_number within the table and the
    row's values as a JSON object, so tables of different shapes share one frame.
    """
    tables = dict(report_tables(sales, thresholds=thresholds))
    parts = []
    for name, order in digest_orders().items():
        top = tables[name].orderBy(*order).limit(rows)
        parts.append(top.select(
            F.lit(name).alias("table_name"),
            F.row_number().over(Window.orderBy(*order)).alias("row_number"),
            F.to_json(F.struct(*[F.col(c) for c in top.columns])).alias("row"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_report(
    spark: SparkSession,
    sales: DataFrame,
    base: str,
    run_decline: bool = True,
    run_cross_sell: bool = True,
    run_scope: bool = True,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    absent: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Compute every enabled analysis once and write the report tables under ``base``.

    Each analysis is materialised once under ``base/work``; the combined
    findings are the union of those files, exported as CSV and read back, and
    the non-empty tables are then copied to ``base/tables``. Returns the combined
    findings (from the CSV) and the list of written tables. ``absent`` names columns
    that the export lacks; they take no part in any grouping. Without visit
    frequencies or call durations, the peer table built on them is left out; without
    a region, the peer analyses are refused.
    """
    if run_scope and "region" in absent:
        raise ValueError("the peer analyses need the column Region; run the report without them")
    sales = fill_absent(sales, absent)
    work = f"{base}/work"
    parts: list[tuple[str, DataFrame]] = []
    if run_decline:
        parts.append(("Period Analysis", storage.materialise(
            spark, blank_absent(decline_findings(sales, thresholds=thresholds), absent), f"{work}/period_analysis")))
    if run_cross_sell:
        parts.append(("Cross Selling", storage.materialise(
            spark, blank_absent(cross_sell_findings(sales, thresholds=thresholds), absent), f"{work}/cross_selling")))
    combined = combined_findings(sales, False, False)
    for _, df in parts:
        combined = combined.unionByName(df)
    storage.write_findings_csv(combined, f"{base}/findings_csv")
    findings = storage.read_findings_csv(spark, f"{base}/findings_csv")
    tables = [("Combined", findings), *parts]
    if run_scope:
        bench = storage.materialise(spark, B.peer_benchmarks(sales, thresholds=thresholds), f"{work}/benchmarks")
        scope = B.scope_tables(sales, thresholds=thresholds, bench=bench)
        for name, (key, df) in zip(REPORT_TABLES[3:], scope.items()):
            if set(absent_columns(B.TABLE_NEEDS.get(key, ()))) & set(absent):
                continue
            tables.append((name, storage.materialise(spark, df, f"{work}/{key}")))
    written = storage.write_tables(spark, tables, f"{base}/tables")
    positions = spark.createDataFrame(
        [(n, p) for p, n in enumerate(REPORT_TABLES, start=1)], "table_name string, _pos int"
    )
    listing = written.drop("position").join(positions, "table_name").select(
        F.col("_pos").alias("position"), "table_name", "rows"
    )
    return findings.select(*FINDINGS_COLUMNS), listing


def absent_columns(headers: Sequence[str]) -> list[str]:
    """The raw columns that belong to export headers."""
    return [c for h, c in zip(EXPORT_HEADERS, RAW_COLUMNS) if h in headers]


def export_findings(spark: SparkSession, raw: DataFrame, base: str, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Combined findings of raw lines that may lack optional columns.

    An absent column takes no part in any grouping; in the findings it is empty
    text or a null coordinate. Writes the absent columns' headers, the cleaned
    lines and the findings as CSV under ``base``.
    """
    headers = missing_columns(raw)
    absent = absent_columns(headers)
    lines = clean_invoice_lines(conform_raw(raw))
    spark.createDataFrame([(h,) for h in headers], "missing_column string").write.parquet(f"{base}/missing_columns")
    sales = fill_absent(storage.materialise(spark, lines, f"{base}/sales"), absent)
    storage.write_findings_csv(blank_absent(combined_findings(sales, thresholds=thresholds), absent), f"{base}/findings_csv")
    return storage.read_findings_csv(spark, f"{base}/findings_csv")


def export_folder_report(spark: SparkSession, folder: str, base: str) -> DataFrame:
    """Combined findings over all CSV exports in ``folder``, taken as one sales history.

    Also writes under ``base`` which columns each file lacks and which files were set aside.
    """
    exports = read_export_folder(spark, folder)
    exports.missing.write.parquet(f"{base}/missing_by_file")
    exports.rejected.write.parquet(f"{base}/rejected")
    return export_findings(spark, exports.lines, f"{base}/report")


def sales_report(
    spark: SparkSession,
    raw: DataFrame,
    base: str,
    years: Sequence[int] = (),
    quarters: Sequence[str] = (),
    months: Sequence[int] = (),
    role: str = ROLE_MANAGEMENT,
    identity: str | None = None,
    run_decline: bool = True,
    run_cross_sell: bool = True,
    run_scope: bool = True,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Clean raw lines, scope them, run the enabled analyses and write the whole report.

    Writes under ``base``: the missing-column report, the scoped snapshot
    (partitioned by year), the combined findings as CSV, each non-empty report
    table and the run manifest. Returns the combined findings read back from
    the CSV export. An unknown role stops the run before any job starts.
    """
    headers = missing_columns(raw)
    absent = absent_columns(headers)
    raw = spread(conform_raw(raw))
    role_filter(raw, role, identity)  # validates role and identity; no job runs
    spark.createDataFrame([(h,) for h in headers], "missing_column string").write.parquet(f"{base}/missing_columns")
    scoped = scoped_sales(clean_invoice_lines(raw), years, quarters, months, role, identity)
    storage.write_snapshot(scoped, f"{base}/snapshot")
    sales = storage.read_snapshot(spark, f"{base}/snapshot")
    if sales.isEmpty():
        return combined_findings(sales, False, False)
    findings, _ = write_report(spark, sales, base, run_decline, run_cross_sell, run_scope, thresholds, absent)
    run_manifest(findings, sales, role, identity, years, quarters, months).write.parquet(f"{base}/manifest")
    return findings
