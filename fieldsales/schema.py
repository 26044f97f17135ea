"""Column lists and schemas shared by the analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fieldsales.config import RAW_COLUMNS

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])

MONEY = T.DecimalType(18, 2)
TOTAL_MONEY = T.DecimalType(38, 2)

CLEAN_SCHEMA = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("salesperson_code", T.StringType()),
    T.StructField("salesperson_name", T.StringType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("region", T.StringType()),
    T.StructField("regional_manager", T.StringType()),
    T.StructField("check_in_time", T.StringType()),
    T.StructField("check_out_time", T.StringType()),
    T.StructField("call_minutes", T.DoubleType()),
    T.StructField("store_latitude", T.DoubleType()),
    T.StructField("store_longitude", T.DoubleType()),
    T.StructField("visit_frequency", T.DoubleType()),
    T.StructField("invoice_no", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("qty", T.DoubleType()),
    T.StructField("rate", MONEY),
    T.StructField("line_total", MONEY),
    T.StructField("invoice_total", MONEY),
    T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("month_num", T.IntegerType()),
])
CLEAN_COLUMNS = tuple(f.name for f in CLEAN_SCHEMA)

# Store attributes that, with the product, identify a decline group.
STORE_ATTRIBUTES = (
    "store_name", "region", "regional_manager", "salesperson_name",
    "salesperson_code", "store_latitude", "store_longitude",
)
DECLINE_KEYS = (
    "store_id", "store_name", "region", "regional_manager", "salesperson_name",
    "salesperson_code", "store_latitude", "store_longitude", "product",
)

FINDINGS_SCHEMA = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("regional_manager", T.StringType()),
    T.StructField("salesperson_name", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("reason_type", T.StringType()),
    T.StructField("period_type", T.StringType()),
    T.StructField("observation_type", T.StringType()),
    T.StructField("prev_period", T.StringType()),
    T.StructField("curr_period", T.StringType()),
    T.StructField("prev_sales", T.DoubleType()),
    T.StructField("curr_sales", T.DoubleType()),
    T.StructField("pct_change", T.DoubleType()),
    T.StructField("impact", T.DoubleType()),
    T.StructField("analysis_type", T.StringType()),
    T.StructField("reason_description", T.StringType()),
    T.StructField("priority", T.StringType()),
    T.StructField("store_latitude", T.DoubleType()),
    T.StructField("store_longitude", T.DoubleType()),
    T.StructField("salesperson_code", T.StringType()),
])
FINDINGS_COLUMNS = tuple(f.name for f in FINDINGS_SCHEMA)
# The first sixteen findings columns are the ones shown on a results page.
DISPLAY_COLUMNS = FINDINGS_COLUMNS[:16]

UPLOAD_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("uploaded_by", T.StringType()),
    T.StructField("content", T.BinaryType()),
])


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty DataFrame that still carries the full schema."""
    return spark.createDataFrame([], schema)
