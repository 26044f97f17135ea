"""Business thresholds, labels and the export's column names.

Every analysis takes a :class:`Thresholds`; the defaults are the rules the
field-sales team reports against.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

# Text that the order-system export writes for "no value".
NULL_TOKENS = ("N/A", "NA", "n/a", "NULL", "null", "None", "NaN", "nan", "#N/A", "<NA>")

# Header names of the invoice-line export, in export order.
EXPORT_HEADERS = (
    "StoreID", "Store_Name", "Salesperson_Code", "Salesperson_Name",
    "Date", "Region", "Regional_Manager",
    "Store CheckIn Time", "Store Check Out Time",
    "Avg_Call_Duration", "StoreLatitude", "StoreLongitude",
    "Visit Frequency", "InvoiceNo", "Product", "Qty", "Rate",
    "LineTotal", "InvoiceTotal",
)

# Our raw column name for each export header, in the same order.
RAW_COLUMNS = (
    "store_id", "store_name", "salesperson_code", "salesperson_name",
    "invoice_date", "region", "regional_manager",
    "store_checkin_time", "store_checkout_time",
    "avg_call_duration", "store_latitude", "store_longitude",
    "visit_frequency", "invoice_no", "product", "qty", "rate",
    "line_total", "invoice_total",
)

# Headers without which findings can't be worked out.
REPORT_HEADERS = ("StoreID", "Date", "Product", "InvoiceNo", "LineTotal")

HEADER_TO_COLUMN = dict(zip(EXPORT_HEADERS, RAW_COLUMNS))

# Roles a report can be scoped to.
ROLE_MANAGEMENT = "Management"
ROLE_REGIONAL = "Regional Manager"
ROLE_SALES = "Salesperson"
ROLES = (ROLE_MANAGEMENT, ROLE_REGIONAL, ROLE_SALES)

# Finding labels.
FULL_DROP = "Full Sales Drop"
CRITICAL_DECLINE = "Critical Decline"
MISSING_PRODUCT = "Missing High-Value Product"
BUNDLE = "Bundle Opportunity"
ISSUE = "Issue"
OPPORTUNITY = "Opportunity"
CROSS_SELLING = "Cross Selling"
NOT_APPLICABLE = "N/A"
PRIORITY_CRITICAL = "Critical"
PRIORITY_HIGH = "High"
PRIORITY_NORMAL = "Normal"
REVENUE_GROWTH = "Revenue Growth"
HIGH_POTENTIAL_REGION = "High Potential Region"


@dataclass(frozen=True)
class Grain:
    """One calendar grain of the decline analysis."""

    column: str          # label column of the cleaned sales table
    period_type: str     # label written to findings
    analysis_type: str
    note: str            # note when fewer than two periods are observed


MONTH = Grain("month", "Monthly", "Period (Mth)", "Need ≥ 2 months")
QUARTER = Grain("quarter", "Quarterly", "Period (Qtr)", "Need ≥ 2 quarters")
YEAR = Grain("year", "Yearly", "Period (Yr)", "Need ≥ 2 years")
GRAINS = (MONTH, QUARTER, YEAR)
GRAIN_BY_NAME = {g.column: g for g in GRAINS}


@dataclass(frozen=True)
class Thresholds:
    """Rules of the decline, cross-sell and service analyses."""

    critical_decline_pct: Decimal = Decimal("-50.0")
    min_prev_period_sales: Decimal = Decimal("500")
    min_period_invoices: int = 2
    min_store_invoices: int = 5
    min_product_stores: int = 3
    min_product_mean: float = 1000.0
    min_pair_invoices: int = 3
    min_pair_share: Decimal = Decimal("0.4")
    missing_product_adoption: float = 0.25
    bundle_conversion: float = 0.3
    min_bundle_impact: float = 1000.0
    service_quantile: float = 0.25
    page_size: int = 200


DEFAULT_THRESHOLDS = Thresholds()
