"""Typed schemas of the landed tables and the names of the model tables."""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(10, 2)
_B = T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SHOP_ORDERS = _schema(
    ("order_id", _S), ("customer_id", _S), ("order_status", _S),
    ("order_purchase_timestamp", _TS), ("order_approved_at", _TS),
    ("order_delivered_carrier_date", _TS), ("order_delivered_customer_date", _TS),
    ("order_estimated_delivery_date", _TS),
)
SHOP_CUSTOMERS = _schema(
    ("customer_id", _S), ("customer_unique_id", _S), ("customer_zip_code_prefix", _S),
    ("customer_city", _S), ("customer_state", _S),
)
ORDER_LINES = _schema(
    ("order_id", _S), ("order_item_id", _I), ("product_id", _S), ("seller_id", _S),
    ("shipping_limit_date", _TS), ("price", _MONEY), ("freight_value", _MONEY),
)
ORDER_PAYMENTS = _schema(
    ("order_id", _S), ("payment_sequential", _I), ("payment_type", _S),
    ("payment_installments", _I), ("payment_value", _MONEY),
)
PRODUCTS = _schema(
    ("product_id", _S), ("product_category_name", _S), ("product_name_length", _I),
    ("product_description_length", _I), ("product_photos_qty", _I), ("product_weight_g", _I),
    ("product_length_cm", _I), ("product_height_cm", _I), ("product_width_cm", _I),
)
SELLERS = _schema(
    ("seller_id", _S), ("seller_zip_code_prefix", _S), ("seller_city", _S), ("seller_state", _S),
)
CATEGORY_TRANSLATION = _schema(
    ("product_category_name", _S), ("product_category_name_english", _S),
)
RUN_LOG = _schema(
    ("run_id", _S), ("pipeline_name", _S), ("run_date", _TS), ("status", _S),
    ("duration_seconds", _L), ("rows_processed", _L), ("rows_per_second", _L),
)
ACTIVITY_LOG = _schema(
    ("log_id", _S), ("agent_name", _S), ("run_time", _TS), ("status", _S),
    ("summary", _S), ("slack_channel", _S),
)
TABLE_THRESHOLDS = _schema(
    ("table_name", _S), ("grain_column", _S), ("min_rows", _L), ("max_rows", _L),
    ("max_freshness_hours", _I), ("is_active", _B),
)
DEMO_ORDERS = _schema(
    ("order_id", _L), ("customer_id", _S), ("order_date", _TS), ("status", _S), ("amount", _MONEY),
)
DEMO_CUSTOMERS = _schema(
    ("customer_id", _S), ("first_name", _S), ("last_name", _S), ("email", _S), ("created_at", _TS),
)

# The twelve landed tables, in the order the monitoring jobs list them.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": SHOP_ORDERS,
    "shop_customers": SHOP_CUSTOMERS,
    "order_lines": ORDER_LINES,
    "order_payments": ORDER_PAYMENTS,
    "products": PRODUCTS,
    "sellers": SELLERS,
    "category_translation": CATEGORY_TRANSLATION,
    "run_log": RUN_LOG,
    "activity_log": ACTIVITY_LOG,
    "table_thresholds": TABLE_THRESHOLDS,
    "demo_orders": DEMO_ORDERS,
    "demo_customers": DEMO_CUSTOMERS,
}

# The seven order-domain feeds that the report is built from.
ORDER_DOMAIN_TABLES = (
    "shop_orders", "shop_customers", "order_lines", "order_payments",
    "products", "sellers", "category_translation",
)

# Declared text lengths of the order-domain feeds; longer text fails a load.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "shop_orders": {"order_id": 50, "customer_id": 50, "order_status": 20},
    "shop_customers": {"customer_id": 50, "customer_unique_id": 50,
                       "customer_zip_code_prefix": 10, "customer_city": 100, "customer_state": 5},
    "order_lines": {"order_id": 50, "product_id": 50, "seller_id": 50},
    "order_payments": {"order_id": 50, "payment_type": 20},
    "products": {"product_id": 50, "product_category_name": 100},
    "sellers": {"seller_id": 50, "seller_zip_code_prefix": 10, "seller_city": 100, "seller_state": 5},
    "category_translation": {"product_category_name": 100, "product_category_name_english": 100},
}

# Those of them that decide what the report says.
REPORT_INPUTS = tuple(name for name in ORDER_DOMAIN_TABLES if name != "sellers")

# Staged, modelled and report tables written by the report build, by layer.
STAGED_TABLES = (
    "stg_orders", "stg_customers", "stg_order_items", "stg_order_payments",
    "stg_products", "stg_sellers",
)
MODEL_TABLES = ("fct_shop_orders", "dim_customers", "dim_products", "dim_sellers", "dim_payments")
REPORT_TABLE = "rpt_orders"

_TOTAL = T.DecimalType(18, 2)
REPORT_SCHEMA = _schema(
    ("order_id", _S), ("customer_id", _S), ("customer_unique_id", _S), ("customer_city", _S), ("customer_state", _S),
    ("customer_segment", _S), ("order_status", _S), ("ordered_at", _TS), ("approved_at", _TS), ("shipped_at", _TS),
    ("delivered_at", _TS), ("estimated_delivery_at", _TS), ("is_delivered", _B), ("is_canceled", _B),
    ("days_to_deliver", _I), ("days_early_or_late", _I), ("delivery_status", _S), ("delivery_speed_tier", _S),
    ("total_items", _L), ("total_price", _TOTAL), ("total_freight", _TOTAL), ("total_order_value", _TOTAL),
    ("primary_category", _S), ("primary_payment_type", _S), ("total_payment_value", _TOTAL),
    ("freight_pct_of_order", T.DecimalType(9, 2)), ("order_year", _I), ("order_month_num", _I), ("order_day_of_week", _I),
)

# The nineteen tables of the health inventory and the layer each belongs to.
INVENTORY_LAYERS: dict[str, str] = {
    **{name: "Ingestion" for name in ORDER_DOMAIN_TABLES},
    **{name: "Transformation" for name in STAGED_TABLES},
    **{name: "Modeling" for name in MODEL_TABLES},
    REPORT_TABLE: "Analytics Layer",
}

# Grain column of each raw and production table, as the grain report lists it.
GRAIN_COLUMNS: tuple[tuple[str, str], ...] = (
    ("shop_orders", "order_id"),
    ("shop_customers", "customer_id"),
    ("order_lines", "order_id"),
    ("order_payments", "order_id"),
    ("products", "product_id"),
    ("sellers", "seller_id"),
    ("fct_shop_orders", "order_id"),
    ("dim_customers", "customer_unique_id"),
    ("dim_products", "product_id"),
    ("dim_sellers", "seller_id"),
    ("rpt_orders", "order_id"),
)

# Value domains the report's checks test against.
ORDER_STATUSES = ("delivered", "shipped", "canceled", "invoiced", "processing",
                  "unavailable", "approved", "created")
SPEED_TIERS = ("Fast", "Normal", "Slow", "Not Delivered")
SEGMENTS = ("One Time", "Repeat", "Loyal")
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")
DEMO_STATUSES = ("completed", "cancelled", "pending")
