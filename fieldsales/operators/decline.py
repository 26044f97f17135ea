"""Revenue collapses of store-product groups between two periods.

One shuffle of the lines serves all grains and period pairs: lines are summed for
each group and period, and these sums are joined to the (small) table of compared
labels and pivoted into previous and current sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsales.config import (
    CRITICAL_DECLINE, DEFAULT_THRESHOLDS, FULL_DROP, GRAIN_BY_NAME, GRAINS, ISSUE,
    PRIORITY_CRITICAL, Thresholds,
)
from fieldsales.functions.scoped import attach
from fieldsales.operators.cleaning import CLEAN_INVOICE_LINES_SQL
from fieldsales.operators.cross_sell import sql_profiles
from fieldsales.functions.text import money, sentence
from fieldsales.operators.periods import (
    all_present, calendar_rows, consecutive_periods, in_periods, latest_periods, period_groups, period_rows,
)
from fieldsales.schema import DECLINE_KEYS, FINDINGS_COLUMNS, STORE_ATTRIBUTES

PAIR_COLUMNS = ("period_type", "previous_period", "current_period")
# A 64-bit hash of a store's attributes; it only tells apart the sets of one store.
ATTRIBUTE_SET = "_attribute_set"


def _analysis_type(period_type: Column) -> Column:
    out = F.lit(None).cast("string")
    for g in reversed(GRAINS):
        out = F.when(period_type == F.lit(g.period_type), F.lit(g.analysis_type)).otherwise(out)
    return out


def decline_groups(
    sales: DataFrame,
    pairs: DataFrame,
    by: Sequence[str] = (),
    keys: Sequence[str] = DECLINE_KEYS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Declining groups for every compared pair, before any de-duplication.

    ``pairs`` holds ``by`` columns plus period_type, previous_period and
    current_period. Lines with a null in any key are left out; a pair whose
    current period has no such line yields nothing (otherwise every group would
    look like a full drop). Output: ``by``, the pair columns, ``keys``, and the
    exact previous and current sums with their invoice counts.
    """
    by, keys = list(by), list(keys)
    pair_cols = list(PAIR_COLUMNS)
    roles = pairs.select(
        *by, *pair_cols,
        F.explode(F.array(
            F.struct(F.col("previous_period").alias("period"), F.lit(False).alias("is_cur")),
            F.struct(F.col("current_period").alias("period"), F.lit(True).alias("is_cur")),
        )).alias("r"),
    ).select(*by, *pair_cols, "r.period", "r.is_cur")
    # The calendar bounds the number of labels, so they may come to the driver. As
    # literals they keep other lines from being read, expanded or shuffled.
    compared = [tuple(row) for row in roles.select("period_type", "period").distinct().collect()]

    lines = sales.where(all_present(keys)).where(in_periods(compared))
    # A pair only counts when both of its periods have lines with every key
    # present (otherwise every group would look like a full drop). The periods
    # that have such lines form a tiny table, so dead pairs are dropped first.
    observed = calendar_rows(lines, by)
    live_roles = (
        roles.join(observed, [*by, "period_type", "period"], "left_semi")
        .groupBy(*by, *pair_cols).agg(F.count(F.lit(1)).alias("_sides"))
        .where(F.col("_sides") == 2).drop("_sides")
    )
    roles = roles.join(live_roles, [*by, *pair_cols], "left_semi")
    # Each store has few sets of attributes. Lines carry a number in place of the set,
    # and only the groups that decline get the attributes back.
    attributes = [c for c in keys if c not in ("store_id", "product")]
    number = F.xxhash64(*attributes).alias(ATTRIBUTE_SET)
    short = ["store_id", "product", *([ATTRIBUTE_SET] if attributes else [])]
    cells = period_groups(lines.select("*", number) if attributes else lines, short, period_rows(compared), by)
    # Without scopes, the calendar bounds this table. Groups then stay where they were summed.
    tagged = attach(cells, roles if by else F.broadcast(roles), [*by, "period_type", "period"])

    is_cur = F.col("is_cur")
    groups = tagged.groupBy(*by, *pair_cols, *short).agg(
        F.coalesce(F.sum(F.when(~is_cur, F.col("revenue"))), F.lit(0)).alias("prev"),
        F.coalesce(F.sum(F.when(is_cur, F.col("revenue"))), F.lit(0)).alias("cur"),
        F.coalesce(F.sum(F.when(~is_cur, F.col("invoices"))), F.lit(0)).alias("prev_invoices"),
        F.coalesce(F.sum(F.when(is_cur, F.col("invoices"))), F.lit(0)).alias("cur_invoices"),
    )
    t = thresholds
    prev, cur = F.col("prev"), F.col("cur")
    declining = groups.where(
        (prev >= F.lit(t.min_prev_period_sales))
        & (F.greatest("prev_invoices", "cur_invoices") >= F.lit(t.min_period_invoices))
        & ((cur == 0) | ((cur - prev) * 100 <= F.lit(t.critical_decline_pct) * prev))
    )
    if not attributes:
        return declining
    sets = lines.select("store_id", *attributes).distinct().select("*", number)
    named = declining.join(sets, ["store_id", ATTRIBUTE_SET])
    return named.select(*by, *pair_cols, *keys, "prev", "cur", "prev_invoices", "cur_invoices")


def as_findings(groups: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Project declining groups to the findings columns (plus ``by``)."""
    prev, cur = F.col("prev"), F.col("cur")
    pct = (cur.cast("double") - prev.cast("double")) / prev.cast("double") * 100
    full_drop = cur == 0
    impact = F.bround(F.abs(cur - prev), 0)
    described = groups.withColumns({
        "reason_type": F.when(full_drop, F.lit(FULL_DROP)).otherwise(F.lit(CRITICAL_DECLINE)),
        "prev_sales": F.bround(prev, 0).cast("double"),
        "curr_sales": F.bround(cur, 0).cast("double"),
        "pct_change": F.bround(pct, 1),
        "impact": impact.cast("double"),
        "analysis_type": _analysis_type(F.col("period_type")),
        "observation_type": F.lit(ISSUE),
        "priority": F.lit(PRIORITY_CRITICAL),
        "prev_period": F.col("previous_period"),
        "curr_period": F.col("current_period"),
    })
    text = F.when(
        full_drop,
        sentence("No sales in ", F.col("current_period"), " after ", money(F.col("prev_sales")),
                 " in ", F.col("previous_period"), "."),
    ).otherwise(
        sentence("Sales fell ", F.format_number(F.abs(F.col("pct_change")), 1), "% from ",
                 money(F.col("prev_sales")), " in ", F.col("previous_period"), " to ",
                 money(F.col("curr_sales")), " in ", F.col("current_period"), ", a loss of ",
                 money(F.col("impact")), "."),
    )
    described = described.withColumn("reason_description", text)
    for c in FINDINGS_COLUMNS:
        if c not in described.columns:
            described = described.withColumn(c, F.lit(None).cast("string"))
    return described.select(*by, *FINDINGS_COLUMNS)


def _pairs_for(sales: DataFrame, grain: str, previous: str, current: str) -> DataFrame:
    g = GRAIN_BY_NAME[grain]
    return sales.sparkSession.createDataFrame(
        [(g.period_type, str(previous), str(current))], list(PAIR_COLUMNS)
    )


def period_decline(
    sales: DataFrame,
    grain: str = "year",
    previous: str = "2023",
    current: str = "2024",
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Groups whose revenue collapsed from ``previous`` to ``current`` at one grain.

    ``grain`` is month (labels 2024-05), quarter (2024Q2) or year (2024).
    """
    pairs = _pairs_for(sales, grain, previous, current)
    return as_findings(decline_groups(sales, pairs, thresholds=thresholds))


def latest_pairs(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return latest_periods(sales, by).where(F.col("previous_period").isNotNull())


def yearly_decline(sales: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Groups that lost at least half their revenue between the two latest observed years."""
    pairs = latest_pairs(sales).where(F.col("period_type") == F.lit(GRAIN_BY_NAME["year"].period_type))
    return as_findings(decline_groups(sales, pairs, thresholds=thresholds))


def _one_per_store_product(findings: DataFrame, by: Sequence[str]) -> DataFrame:
    """Keep one finding per store, product and grain: full drops first, then larger
    impact, then the smallest attributes. An arg-min over a struct, so partial
    aggregation does the work map-side and no window is needed."""
    by = list(by)
    severity = F.when(F.col("reason_type") == F.lit(FULL_DROP), 0).otherwise(1)
    rest = [c for c in FINDINGS_COLUMNS if c not in ("store_id", "product", "analysis_type")]
    order = F.struct(
        severity.alias("_sev"), (-F.col("impact")).alias("_neg_impact"),
        *[F.col(c).alias(f"_k_{c}") for c in STORE_ATTRIBUTES],
        *[F.col(c) for c in rest],
    )
    best = findings.groupBy(*by, "store_id", "product", "analysis_type").agg(F.min(order).alias("b"))
    return best.select(*by, *[
        F.col(c) if c in ("store_id", "product", "analysis_type") else F.col(f"b.{c}").alias(c)
        for c in FINDINGS_COLUMNS
    ])


def decline_findings(
    sales: DataFrame, by: Sequence[str] = (), thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Declines for the latest month, quarter and year, one per store, product and grain."""
    groups = decline_groups(sales, latest_pairs(sales, by), by, thresholds=thresholds)
    return _one_per_store_product(as_findings(groups, by), by)


def period_summary(
    sales: DataFrame, by: Sequence[str] = (), thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Per grain: the compared periods and the decline rows found before de-duplication."""
    by = list(by)
    periods = latest_periods(sales, by)
    groups = decline_groups(sales, latest_pairs(sales, by), by, thresholds=thresholds)
    counts = groups.groupBy(*by, "period_type").agg(F.count(F.lit(1)).alias("critical_rows"))
    note = F.lit(None).cast("string")
    for g in GRAINS:
        note = F.when(F.col("period_type") == F.lit(g.period_type), F.lit(g.note)).otherwise(note)
    two = F.col("previous_period").isNotNull()
    out = periods.join(counts, [*by, "period_type"], "left").select(
        *by,
        "period_type",
        F.when(two, F.col("previous_period")).alias("previous_period"),
        F.when(two, F.col("current_period")).alias("current_period"),
        F.when(two, F.coalesce(F.col("critical_rows"), F.lit(0))).cast("bigint").alias("critical_rows"),
        F.when(~two, note).alias("note"),
    )
    return out


def decline_history(
    sales: DataFrame, by: Sequence[str] = (), thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Declines for every pair of consecutive observed periods of each grain, not de-duplicated."""
    groups = decline_groups(sales, consecutive_periods(sales, by), by, thresholds=thresholds)
    return as_findings(groups, by)


def decline_by_store_product(
    sales: DataFrame,
    profiles: DataFrame,
    by: Sequence[str] = (),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Declines keyed on store and product only, with store attributes from ``profiles``.

    A salesperson change or a renamed store no longer splits a store's revenue,
    so it cannot look like a collapse.
    """
    return _by_store_product(sales, profiles, latest_pairs(sales, by), by, thresholds)


def decline_history_by_store_product(
    sales: DataFrame,
    profiles: DataFrame,
    by: Sequence[str] = (),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """As :func:`decline_by_store_product`, for every pair of consecutive observed periods."""
    return _by_store_product(sales, profiles, consecutive_periods(sales, by), by, thresholds)


def _by_store_product(
    sales: DataFrame, profiles: DataFrame, pairs: DataFrame, by: Sequence[str], thresholds: Thresholds
) -> DataFrame:
    by = list(by)
    groups = decline_groups(sales, pairs, by, keys=("store_id", "product"), thresholds=thresholds)
    attrs = profiles.select(*by, "store_id", *STORE_ATTRIBUTES)
    return as_findings(groups.join(attrs, [*by, "store_id"], "left"), by)


# ------------------------------------------------------------- reference SQL
# DuckDB statements that state what the decline queries return, over a view
# named invoice_lines. They re-derive everything from the raw lines.

def _sql_keys(keys=DECLINE_KEYS) -> str:
    return ", ".join(keys)


def _sql_decline(
    pairs_cte: str,
    keys=DECLINE_KEYS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    profiled: bool = False,
    scope: str | None = None,
    scope_source: str | None = None,
) -> str:
    """CTEs grains, pairs, lines, groups, live, kept, findings for the pairs given by ``pairs_cte``.

    With ``profiled``, groups are keyed on store and product and take the
    store attributes from the store profiles. With ``scope`` (a column named
    after the cleaned sales column ``scope_source``), every period, group and
    join is taken per value of it.
    """
    k = _sql_keys(keys)
    present = " AND ".join(f"{c} IS NOT NULL" for c in keys)
    t = thresholds
    sc = f"{scope}, " if scope else ""
    on_scope = f"g.{scope} = p.{scope} AND " if scope else ""
    sales_src = (
        f"SELECT *, {scope_source} AS {scope} FROM ({CLEAN_INVOICE_LINES_SQL}) WHERE {scope_source} IS NOT NULL"
        if scope else CLEAN_INVOICE_LINES_SQL
    )
    analysis = "CASE period_type " + " ".join(
        f"WHEN '{g.period_type}' THEN '{g.analysis_type}'" for g in GRAINS) + " END"
    profiles = f"{sql_profiles()},\n" if profiled else ""
    profiled_kept = (
        "profiled_kept AS (SELECT k.*, " + ", ".join("p." + c for c in STORE_ATTRIBUTES)
        + " FROM kept k LEFT JOIN profiles p USING (store_id)),"
        if profiled else ""
    )
    return f"""sales AS ({sales_src}),
{profiles}grains AS (
  SELECT *, 'Monthly' AS period_type, month AS period FROM sales
  UNION ALL SELECT *, 'Quarterly' AS period_type, quarter AS period FROM sales
  UNION ALL SELECT *, 'Yearly' AS period_type, CAST(year AS VARCHAR) AS period FROM sales),
labels AS (SELECT DISTINCT {sc}period_type, period FROM grains),
ordered AS (
  SELECT {sc}period_type, period,
         row_number() OVER (PARTITION BY {sc}period_type ORDER BY period DESC) AS rn,
         lag(period) OVER (PARTITION BY {sc}period_type ORDER BY period) AS before
  FROM labels),
latest AS (
  SELECT {sc}period_type,
         max(period) FILTER (WHERE rn = 2) AS previous_period,
         max(period) FILTER (WHERE rn = 1) AS current_period
  FROM ordered GROUP BY {sc}period_type),
pairs AS ({pairs_cte}),
lines AS (
  SELECT g.*, p.previous_period, p.current_period, g.period = p.current_period AS is_cur
  FROM grains g JOIN pairs p
    ON {on_scope}g.period_type = p.period_type AND g.period IN (p.previous_period, p.current_period)
  WHERE {present}),
groups AS (
  SELECT {sc}period_type, previous_period, current_period, {k},
         COALESCE(SUM(line_total) FILTER (WHERE NOT is_cur), 0) AS prev,
         COALESCE(SUM(line_total) FILTER (WHERE is_cur), 0) AS cur,
         COUNT(DISTINCT invoice_no) FILTER (WHERE NOT is_cur) AS prev_invoices,
         COUNT(DISTINCT invoice_no) FILTER (WHERE is_cur) AS cur_invoices,
         bool_or(is_cur) AS has_cur, bool_or(NOT is_cur) AS has_prev
  FROM lines GROUP BY {sc}period_type, previous_period, current_period, {k}),
live AS (
  SELECT {sc}period_type, previous_period, current_period FROM groups
  GROUP BY {sc}period_type, previous_period, current_period
  HAVING bool_or(has_cur) AND bool_or(has_prev)),
kept AS (
  SELECT g.* FROM groups g JOIN live USING ({sc}period_type, previous_period, current_period)
  WHERE prev >= {t.min_prev_period_sales}
    AND greatest(prev_invoices, cur_invoices) >= {t.min_period_invoices}
    AND (cur = 0 OR (cur - prev) * 100 <= {t.critical_decline_pct} * prev)),
{profiled_kept}
rounded AS (
  SELECT *,
         round_even(prev, 0)::DOUBLE AS prev_sales,
         round_even(cur, 0)::DOUBLE AS curr_sales,
         round_even((cur::DOUBLE - prev::DOUBLE) / prev::DOUBLE * 100, 1) AS pct_change,
         round_even(abs(cur - prev), 0)::DOUBLE AS impact
  FROM {"profiled_kept" if profiled else "kept"}),
findings AS (
  SELECT {sc}store_id, store_name, region, regional_manager, salesperson_name, product,
         CASE WHEN cur = 0 THEN '{FULL_DROP}' ELSE '{CRITICAL_DECLINE}' END AS reason_type,
         period_type, '{ISSUE}' AS observation_type,
         previous_period AS prev_period, current_period AS curr_period,
         prev_sales, curr_sales, pct_change, impact,
         {analysis} AS analysis_type,
         CASE WHEN cur = 0
              THEN 'No sales in ' || current_period || ' after ' || format('{{:,.0f}}', prev_sales)
                   || ' in ' || previous_period || '.'
              ELSE 'Sales fell ' || format('{{:,.1f}}', abs(pct_change)) || '% from '
                   || format('{{:,.0f}}', prev_sales) || ' in ' || previous_period || ' to '
                   || format('{{:,.0f}}', curr_sales) || ' in ' || current_period
                   || ', a loss of ' || format('{{:,.0f}}', impact) || '.'
         END AS reason_description,
         '{PRIORITY_CRITICAL}' AS priority, store_latitude, store_longitude, salesperson_code
  FROM rounded)"""


_FINDINGS_LIST = ", ".join(FINDINGS_COLUMNS)

# Declines between the two latest observed years.
YEARLY_DECLINE_SQL = (
    "WITH " + _sql_decline("SELECT * FROM latest WHERE period_type = 'Yearly' AND previous_period IS NOT NULL")
    + f"\nSELECT {_FINDINGS_LIST} FROM findings"
)

# Declines from 2023 to 2024 at the yearly grain.
PERIOD_DECLINE_SQL = (
    "WITH " + _sql_decline("SELECT 'Yearly' AS period_type, '2023' AS previous_period, '2024' AS current_period")
    + f"\nSELECT {_FINDINGS_LIST} FROM findings"
)

# Declines for the latest month, quarter and year, one per store, product and grain.
DECLINE_FINDINGS_SQL = (
    "WITH " + _sql_decline("SELECT * FROM latest WHERE previous_period IS NOT NULL")
    + f""",
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY store_id, product, analysis_type
    ORDER BY CASE WHEN reason_type = '{FULL_DROP}' THEN 0 ELSE 1 END, impact DESC,
             store_name, region, regional_manager, salesperson_name, salesperson_code,
             store_latitude, store_longitude) AS rn
  FROM findings)
SELECT {_FINDINGS_LIST} FROM ranked WHERE rn = 1"""
)

# Compared periods per grain and the decline rows found before de-duplication.
PERIOD_SUMMARY_SQL = (
    "WITH " + _sql_decline("SELECT * FROM latest WHERE previous_period IS NOT NULL")
    + """,
counts AS (SELECT period_type, count(*) AS n FROM findings GROUP BY period_type)
SELECT l.period_type,
       CASE WHEN l.previous_period IS NOT NULL THEN l.previous_period END AS previous_period,
       CASE WHEN l.previous_period IS NOT NULL THEN l.current_period END AS current_period,
       CASE WHEN l.previous_period IS NOT NULL THEN COALESCE(c.n, 0) END::BIGINT AS critical_rows,
       CASE WHEN l.previous_period IS NULL THEN CASE l.period_type
            WHEN 'Monthly' THEN 'Need ≥ 2 months' WHEN 'Quarterly' THEN 'Need ≥ 2 quarters'
            ELSE 'Need ≥ 2 years' END END AS note
FROM latest l LEFT JOIN counts c USING (period_type)"""
)

# Declines for every pair of consecutive observed periods of each grain.
DECLINE_HISTORY_SQL = (
    "WITH " + _sql_decline(
        "SELECT period_type, before AS previous_period, period AS current_period "
        "FROM ordered WHERE before IS NOT NULL")
    + f"\nSELECT {_FINDINGS_LIST} FROM findings"
)

# Latest and second-latest observed label of each grain.
LATEST_PERIODS_SQL = (
    "WITH " + _sql_decline("SELECT * FROM latest WHERE false")
    + "\nSELECT period_type, previous_period, current_period FROM latest"
)

# Declines keyed on store and product only, with attributes from the store profiles.
DECLINE_BY_STORE_PRODUCT_SQL = (
    "WITH " + _sql_decline("SELECT * FROM latest WHERE previous_period IS NOT NULL",
                           keys=("store_id", "product"), profiled=True)
    + f"\nSELECT {_FINDINGS_LIST} FROM findings"
)

# The same for every pair of consecutive observed periods.
DECLINE_HISTORY_BY_STORE_PRODUCT_SQL = (
    "WITH " + _sql_decline(
        "SELECT period_type, before AS previous_period, period AS current_period "
        "FROM ordered WHERE before IS NOT NULL", keys=("store_id", "product"), profiled=True)
    + f"\nSELECT {_FINDINGS_LIST} FROM findings"
)

# Decline findings inside every regional manager's own scope.
MANAGER_DECLINE_FINDINGS_SQL = (
    "WITH " + _sql_decline("SELECT * FROM latest WHERE previous_period IS NOT NULL",
                           scope="scope_manager", scope_source="regional_manager")
    + f""",
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY scope_manager, store_id, product, analysis_type
    ORDER BY CASE WHEN reason_type = '{FULL_DROP}' THEN 0 ELSE 1 END, impact DESC,
             store_name, region, regional_manager, salesperson_name, salesperson_code,
             store_latitude, store_longitude) AS rn
  FROM findings)
SELECT scope_manager, {_FINDINGS_LIST} FROM ranked WHERE rn = 1"""
)
