"""Ready-to-run jobs over a folder of Parquet tables.

Each job takes a SparkSession and ``tables``: a folder holding
``invoice_lines.parquet`` (raw exported lines, all text), and where needed
``upload_files.parquet``, ``report_requests.parquet`` and
``report_deliveries.parquet``. It returns the result as a DataFrame. Jobs that also write output (CSV exports, snapshots, report
tables) write to a fresh folder per run under the cluster's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsales.operators import assignments as A
from fieldsales.operators import benchmarks as B
from fieldsales.operators import bridge as BR
from fieldsales.operators import cleaning as C
from fieldsales.operators import cross_sell as X
from fieldsales.operators import decline as D
from fieldsales.operators import findings as FD
from fieldsales.operators import harmonise as H
from fieldsales.operators import kpis as K
from fieldsales.operators import periods as PR
from fieldsales.operators import recommend as RD
from fieldsales.operators import reconcile as RC
from fieldsales.operators import restatements as RS
from fieldsales.operators.scoping import filter_values as _filter_values
from fieldsales.operators.scoping import scoped_sales as _scoped_sales
from fieldsales.plans import deliveries as DL
from fieldsales.plans import digest as DG
from fieldsales.plans import report as R
from fieldsales.plans import scopes as S
from fieldsales.plans import upload_peers as UP
from fieldsales.schema import UPLOAD_SCHEMA
from fieldsales.sources import storage
from fieldsales.sources import uploads as U
from fieldsales.sources.raw import missing_columns, read_invoice_lines
from fieldsales.streaming import sales as ST
from fieldsales.streaming import uploads as SU


def raw_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The raw exported invoice lines of the folder, all text."""
    return read_invoice_lines(spark, f"{tables}/invoice_lines.parquet")


def sales(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned sales of all raw lines (the default scope: Management, no filters).

    Read from the cleaned snapshot of this input version, built on first use.
    """
    return storage.cleaned_sales_snapshot(spark, f"{tables}/invoice_lines.parquet", C.clean_invoice_lines)


def upload_files(spark: SparkSession, tables: str) -> DataFrame:
    """The uploaded files of the folder, one row per upload with its bytes."""
    return spark.read.schema(UPLOAD_SCHEMA).parquet(f"{tables}/upload_files.parquet")


def report_requests(spark: SparkSession, tables: str) -> DataFrame:
    """The stored report requests of the folder."""
    return spark.read.parquet(f"{tables}/report_requests.parquet")


def _written_findings(spark: SparkSession, findings: DataFrame, job: str) -> DataFrame:
    path = f"{storage.run_folder(spark, job)}/findings_csv"
    storage.write_findings_csv(findings, path)
    return storage.read_findings_csv(spark, path)


# ----------------------------------------------------------------- cleaning

def clean_invoice_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Clean the raw lines and write the cleaned table partitioned by year."""
    raw = raw_lines(spark, tables)
    absent = missing_columns(spark.read.parquet(f"{tables}/invoice_lines.parquet"))
    base = storage.run_folder(spark, "clean_invoice_lines")
    spark.createDataFrame([(h,) for h in absent], "missing_column string").write.parquet(f"{base}/missing_columns")
    storage.write_snapshot(C.clean_invoice_lines(raw), f"{base}/sales")
    return storage.read_snapshot(spark, f"{base}/sales")


def cleaning_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Write the dropped raw lines to a quarantine table and return them."""
    path = f"{storage.run_folder(spark, 'cleaning_rejects')}/quarantine"
    C.cleaning_rejects(raw_lines(spark, tables)).write.parquet(path)
    return spark.read.parquet(path)


def cleaning_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per parsed raw column: how many values were missing, unparseable or parsed."""
    return C.cleaning_audit(raw_lines(spark, tables))


def duplicate_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Raw lines that occur more than once, with their number of copies."""
    return C.duplicate_lines(raw_lines(spark, tables))


def invoice_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Invoices whose analysed revenue differs from their stated total, and what explains it."""
    return RC.invoice_reconciliation(raw_lines(spark, tables))


def parse_sale_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct raw invoice date text and the calendar date it denotes, or null."""
    return C.parse_sale_dates(raw_lines(spark, tables))


def coerce_measures(spark: SparkSession, tables: str) -> DataFrame:
    """Each measure column's distinct raw texts and their numbers (0 when unparseable)."""
    return C.coerce_measures(raw_lines(spark, tables))


def parse_visit_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct visit-frequency text and its number of visits, units ignored."""
    return C.parse_visit_frequency(raw_lines(spark, tables))


def parse_call_duration(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct call-duration text and its length in minutes."""
    return C.parse_call_duration(raw_lines(spark, tables))


# ------------------------------------------------------------------ scoping

def scoped_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned sales in the default scope (Management, no period filters)."""
    return _scoped_sales(sales(spark, tables))


def sales_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Write the scoped sales as a year-partitioned snapshot and read it back."""
    path = f"{storage.run_folder(spark, 'sales_snapshot')}/snapshot"
    storage.write_snapshot(_scoped_sales(sales(spark, tables)), path)
    return storage.read_snapshot(spark, path)


def sales_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """Headline figures: lines, exact revenue, distinct stores, products, invoices, months, people, dates."""
    return K.sales_kpis(sales(spark, tables))


def approx_sales_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """Headline figures with HyperLogLog distinct counts, for very large inputs."""
    return K.approx_sales_kpis(sales(spark, tables))


def scope_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """Headline figures of every regional manager's and every salesperson's scope."""
    return S.scope_kpis(sales(spark, tables))


def manager_kpis_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly headline figures of every regional manager's scope."""
    return K.manager_kpis_by_month(sales(spark, tables))


def harmonised_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned sales in which case and stray spaces no longer split stores, products, regions or people."""
    return H.harmonised_sales(sales(spark, tables))


def filter_values(spark: SparkSession, tables: str) -> DataFrame:
    """Values offered for filtering: years, quarters, months, managers, salespeople, regions."""
    return _filter_values(sales(spark, tables))


def latest_periods(spark: SparkSession, tables: str) -> DataFrame:
    """Latest and second-latest observed month, quarter and year."""
    return PR.latest_periods(sales(spark, tables))


def input_preview(spark: SparkSession, tables: str) -> DataFrame:
    """The first 100 scoped lines in eleven preview columns, numbered."""
    return K.input_preview(sales(spark, tables))


def store_product_period_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue and distinct invoices per decline group and month, quarter and year."""
    return PR.store_product_period_revenue(sales(spark, tables))


# ------------------------------------------------------------------ decline

def period_decline(spark: SparkSession, tables: str) -> DataFrame:
    """Groups whose revenue collapsed from 2023 to 2024 (the yearly grain, explicit labels)."""
    return D.period_decline(sales(spark, tables), "year", "2023", "2024")


def yearly_decline(spark: SparkSession, tables: str) -> DataFrame:
    """Groups that lost at least half their revenue between the two latest observed years."""
    return D.yearly_decline(sales(spark, tables))


def decline_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Declines for the latest month, quarter and year, one per store, product and grain; written as CSV."""
    return _written_findings(spark, D.decline_findings(sales(spark, tables)), "decline_findings")


def period_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per grain: the compared periods and the decline rows found before de-duplication."""
    return D.period_summary(sales(spark, tables))


def decline_history(spark: SparkSession, tables: str) -> DataFrame:
    """Declines for every pair of consecutive observed periods of each grain (a backfill)."""
    return D.decline_history(sales(spark, tables))


def decline_by_store_product(spark: SparkSession, tables: str) -> DataFrame:
    """Declines keyed on store and product only, with attributes from the store profiles."""
    s = sales(spark, tables)
    return D.decline_by_store_product(s, X.store_profiles(s))


def decline_history_by_store_product(spark: SparkSession, tables: str) -> DataFrame:
    """Declines between all consecutive periods, keyed on store and product only (a backfill)."""
    s = sales(spark, tables)
    return D.decline_history_by_store_product(s, X.store_profiles(s))


def manager_decline_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Decline findings inside every regional manager's own scope, in one job."""
    return S.manager_decline_findings(sales(spark, tables))


def store_assignments(spark: SparkSession, tables: str) -> DataFrame:
    """Each store's serving salespeople, their date span, lines, invoices and revenue."""
    return A.store_assignments(sales(spark, tables))


def revenue_bridge(spark: SparkSession, tables: str) -> DataFrame:
    """Why each product's revenue changed since the period before: stores, range, volume or price."""
    return BR.revenue_bridge(H.harmonised_sales(sales(spark, tables), ["store_id", "product"]))


# --------------------------------------------------------------- cross-sell

def store_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """One profile per store: attributes from its earliest line, first sale date, invoices, lines."""
    return X.store_profiles(sales(spark, tables))


def product_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per product: lines, mean line value, stores, last month sold, sold in the latest month."""
    return X.product_stats(sales(spark, tables))


def basket_pair_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per store and product pair: invoices containing both, and the store's invoices."""
    return X.basket_pair_counts(sales(spark, tables))


def missing_products(spark: SparkSession, tables: str) -> DataFrame:
    """Valuable, widely stocked products that a busy store has never bought."""
    return X.missing_products(sales(spark, tables))


def bundle_opportunities(spark: SparkSession, tables: str) -> DataFrame:
    """Product pairs a store often buys together, scored by the uplift of bundling them."""
    return X.bundle_opportunities(sales(spark, tables))


def cross_sell_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Missing products and bundles, best row per store, product and reason; written as CSV."""
    return _written_findings(spark, X.cross_sell_findings(sales(spark, tables)), "cross_sell_findings")


def recommended_products(spark: SparkSession, tables: str) -> DataFrame:
    """Each busy store's ten likeliest new products, by what stores with a similar range buy."""
    return RD.recommended_products(H.harmonised_sales(sales(spark, tables), ["store_id", "product"]))


def manager_cross_sell_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Cross-sell findings inside every regional manager's own scope, in one job."""
    return S.manager_cross_sell_findings(sales(spark, tables))


# --------------------------------------------------------------- benchmarks

def revenue_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Region-product cells earning less than the median cell, with the gap."""
    return B.revenue_growth(sales(spark, tables))


def under_serviced(spark: SparkSession, tables: str) -> DataFrame:
    """Stores with fewer invoices than the lower quartile, and the revenue the gap may bring."""
    return B.under_serviced(sales(spark, tables))


def high_potential_regions(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue, invoices, stores and revenue per invoice of every region."""
    return B.high_potential_regions(sales(spark, tables))


def top_regions(spark: SparkSession, tables: str) -> DataFrame:
    """The three regions with the highest revenue per invoice."""
    return B.top_regions(B.high_potential_regions(sales(spark, tables)))


def visit_optimisation(spark: SparkSession, tables: str) -> DataFrame:
    """Stores visited less than the median store, High when they also out-earn the median."""
    return B.visit_optimisation(sales(spark, tables))


def salesperson_productivity(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue per minute of average call per salesperson, and the gap to the median."""
    return B.salesperson_productivity(sales(spark, tables))


def peer_benchmarks(spark: SparkSession, tables: str) -> DataFrame:
    """The medians and quartile the peer analyses compare against, in one row."""
    return B.peer_benchmarks(sales(spark, tables))


def approx_peer_benchmarks(spark: SparkSession, tables: str) -> DataFrame:
    """The peer benchmarks from quantile sketches, for inputs too large for exact ones."""
    return B.approx_peer_benchmarks(sales(spark, tables))


def scope_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Headline numbers of the five peer tables, after writing each table (empty ones too)."""
    s = sales(spark, tables)
    base = storage.run_folder(spark, "scope_summary")
    bench = storage.materialise(spark, B.peer_benchmarks(s), f"{base}/benchmarks")
    written = {}
    for name, df in B.scope_tables(s, bench=bench).items():
        df.write.parquet(f"{base}/{name}")
        written[name] = spark.read.parquet(f"{base}/{name}")
    return B.scope_summary_from(written)


def manager_scope_summaries(spark: SparkSession, tables: str) -> DataFrame:
    """Peer-analysis headlines inside every regional manager's own scope."""
    return S.manager_scope_summaries(sales(spark, tables))


def top_revenue_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """The twelve region-product cells with the largest revenue gap."""
    return B.top_revenue_gaps(sales(spark, tables))


def top_under_serviced(spark: SparkSession, tables: str) -> DataFrame:
    """The ten stores with the largest estimated uplift."""
    return B.top_under_serviced(sales(spark, tables))


def top_visit_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """The twelve stores with the largest visit-frequency gap."""
    return B.top_visit_gaps(sales(spark, tables))


def top_productivity_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """The twelve salespeople with the largest productivity gap."""
    return B.top_productivity_gaps(sales(spark, tables))


# ----------------------------------------------------------------- findings

def combined_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Decline and cross-sell findings in one table; written as CSV and read back."""
    return _written_findings(spark, FD.combined_findings(sales(spark, tables)), "combined_findings")


def _combined(spark: SparkSession, tables: str) -> DataFrame:
    return FD.combined_findings(sales(spark, tables))


def findings_changes(spark: SparkSession, tables: str) -> DataFrame:
    """What is new, ongoing or gone since the report of one month earlier."""
    s = sales(spark, tables)
    latest = X.latest_month(s).first()[0]
    before = s.where(F.col("month") < F.lit(latest))
    return FD.findings_changes(FD.combined_findings(before), FD.combined_findings(s))


def filtered_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Combined findings narrowed to region North (other filters: all)."""
    return FD.filtered_findings(_combined(spark, tables))


def findings_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of the combined findings: rows, stores, products, period and cross-sell rows."""
    return FD.findings_summary(_combined(spark, tables))


def product_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Summed impact per product across all findings (a ranking score)."""
    return FD.product_impact(_combined(spark, tables))


def top_impact_products(spark: SparkSession, tables: str) -> DataFrame:
    """The ten products with the highest summed impact."""
    return FD.top_impact_products(_combined(spark, tables))


def findings_page(spark: SparkSession, tables: str) -> DataFrame:
    """The first 200-row page of the combined findings in display columns."""
    return FD.findings_page(_combined(spark, tables))


def store_findings_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Per store: findings, summed impact of issues and of opportunities, products."""
    return FD.store_findings_rollup(_combined(spark, tables))


def findings_csv_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Combined findings exported as CSV and read back with the fixed findings schema."""
    return _written_findings(spark, _combined(spark, tables), "findings_csv_roundtrip")


# ------------------------------------------------------------------ reports

def report_tables_export(spark: SparkSession, tables: str) -> DataFrame:
    """Every non-empty report table written to its own folder, with the rows written."""
    base = storage.run_folder(spark, "report_tables_export")
    return R.report_tables_export(spark, sales(spark, tables), base)


def report_digest(spark: SparkSession, tables: str) -> DataFrame:
    """The first 50 rows of the combined findings and of each peer table, as JSON rows."""
    return R.report_digest(sales(spark, tables))


def run_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Write the manifest of a default report run beside its findings and return it."""
    s = sales(spark, tables)
    base = storage.run_folder(spark, "run_manifest")
    storage.write_findings_csv(FD.combined_findings(s), f"{base}/findings_csv")
    manifest = R.run_manifest(storage.read_findings_csv(spark, f"{base}/findings_csv"), s)
    manifest.write.parquet(f"{base}/manifest")
    return spark.read.parquet(f"{base}/manifest")


def sales_report(spark: SparkSession, tables: str) -> DataFrame:
    """The whole report from raw lines: snapshot, findings CSV, tables, manifest."""
    base = storage.run_folder(spark, "sales_report")
    return R.sales_report(spark, spark.read.parquet(f"{tables}/invoice_lines.parquet"), base)


def request_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Run every stored request; write rejects, each request's findings and manifests."""
    base = storage.run_folder(spark, "request_reports")
    return S.write_request_findings(sales(spark, tables), report_requests(spark, tables), base)


def request_digest(spark: SparkSession, tables: str) -> DataFrame:
    """Every table of every stored request, ranked; written so that each request's part can be read alone."""
    base = storage.run_folder(spark, "request_digest")
    return DG.request_digest(sales(spark, tables), report_requests(spark, tables), base)


def deliver_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Deliver every requested report to the folders and in the formats asked for, and list what arrived."""
    base, requests = storage.run_folder(spark, "deliver_reports"), report_requests(spark, tables)
    deliveries = spark.read.parquet(f"{tables}/report_deliveries.parquet")
    # Reports that nobody receives are not worked out.
    received = requests.join(DL.with_status(deliveries, requests).where(F.col("status") == DL.DELIVERED), "request_id", "left_semi")
    findings, _ = S.request_reports(sales(spark, tables), received, work=f"{base}/work")
    return DL.deliver_reports(storage.materialise(spark, findings, f"{base}/findings"), requests, deliveries, f"{base}/reports")


def request_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """Headline figures of every valid stored report request's scope."""
    return S.request_kpis(sales(spark, tables), report_requests(spark, tables))


# ------------------------------------------------------------------ uploads

def csv_upload_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Raw invoice-line rows of every uploaded CSV file."""
    return U.csv_upload_scan(upload_files(spark, tables))


def workbook_upload_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Raw invoice-line rows of the first sheet of every uploaded workbook."""
    return U.workbook_upload_scan(upload_files(spark, tables))


def upload_missing_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Every upload's expected header names that its header lacks."""
    return U.upload_missing_columns(upload_files(spark, tables))


def upload_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest every upload; write the cleaned rows by year, the missing columns per file and unreadable files."""
    uploads = upload_files(spark, tables)
    base = storage.run_folder(spark, "upload_ingest")
    U.upload_missing_columns(uploads).write.parquet(f"{base}/missing_columns")
    U.unreadable_uploads(uploads).write.parquet(f"{base}/rejected")
    U.upload_ingest(uploads).write.partitionBy("year").parquet(f"{base}/sales")
    return spark.read.schema(U.INGEST_SCHEMA).parquet(f"{base}/sales").select(*U.INGEST_COLUMNS)


def repeated_uploads(spark: SparkSession, tables: str) -> DataFrame:
    """Uploads whose bytes repeat an earlier upload's."""
    return U.repeated_uploads(upload_files(spark, tables))


def upload_restatements(spark: SparkSession, tables: str) -> DataFrame:
    """How each sales month's revenue was restated as late uploads came in."""
    uploads = upload_files(spark, tables)
    return RS.upload_restatements(U.upload_ingest(uploads), uploads, U.repeated_uploads(uploads))


def upload_peer_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Each upload's peer tables; also writes which tables and files were left out, and for which column."""
    uploads, base = upload_files(spark, tables), storage.run_folder(spark, "upload_peer_tables")
    ingested = storage.materialise(spark, U.upload_ingest(uploads), f"{base}/ingested")
    missing = storage.materialise(spark, U.upload_missing_columns(uploads), f"{base}/missing_columns")
    found = UP.upload_peer_tables(ingested, missing, base)
    found.left_out.write.parquet(f"{base}/left_out")
    found.set_aside.write.parquet(f"{base}/set_aside")
    return found.rows.withColumn("file_id", F.col("file_id").cast("bigint"))


def per_upload_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Each upload analysed on its own; files are decoded once and the cleaned rows materialised."""
    base = storage.run_folder(spark, "per_upload_findings")
    ingested = storage.materialise(spark, U.upload_ingest(upload_files(spark, tables)), f"{base}/ingested")
    return S.per_upload_findings(ingested)


# ---------------------------------------------------------------- streaming

def table_stream(tables: str, name: str) -> str:
    """A path from which a stream reads a table stored as one file or as a folder of part files.

    The file source takes a plain path for a folder; a pattern matches either.
    """
    return f"{tables}/{name}.parque[t]"


def streaming_sales_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the raw lines file through the running KPI job; return the figures after all rows."""
    state = storage.run_folder(spark, "streaming_sales_kpis")
    return ST.streaming_sales_kpis(spark, table_stream(tables, "invoice_lines"), state)


def streaming_period_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly revenue per decline group maintained by a stream, late lines included."""
    state = storage.run_folder(spark, "streaming_period_revenue")
    return ST.streaming_period_revenue(spark, table_stream(tables, "invoice_lines"), state)


def incremental_upload_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the upload table's file through the continuous ingest; return the cleaned table."""
    base = storage.run_folder(spark, "incremental_upload_ingest")
    return SU.incremental_upload_ingest(
        spark, table_stream(tables, "upload_files"), f"{base}/sales", f"{base}/state"
    )


def upsert_store_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the uploads through the store-profile merge; return the latest profile table."""
    state = storage.run_folder(spark, "upsert_store_profiles")
    return SU.upsert_store_profiles(spark, table_stream(tables, "upload_files"), state)
