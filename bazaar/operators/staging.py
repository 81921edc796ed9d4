"""Staging: clean each landed feed into one row per natural key.

Every function takes the raw DataFrame (as read by
:func:`bazaar.sources.tables.read_raw`) and returns the staged DataFrame.  Of
rows sharing a key, the one that sorts last by all its columns is kept, so
exact repeats count once and the result does not depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions import latest_per_key, trim_lower, trim_upper


def stage_orders(raw: DataFrame) -> DataFrame:
    """One row per order id, status normalised, timestamps renamed, two flags."""
    orders = latest_per_key(raw.where(F.col("order_id").isNotNull()), ["order_id"])
    status = trim_lower("order_status")
    return orders.select(
        "order_id",
        "customer_id",
        status.alias("order_status"),
        F.col("order_purchase_timestamp").alias("ordered_at"),
        F.col("order_approved_at").alias("approved_at"),
        F.col("order_delivered_carrier_date").alias("shipped_at"),
        F.col("order_delivered_customer_date").alias("delivered_at"),
        F.col("order_estimated_delivery_date").alias("estimated_delivery_at"),
        F.coalesce(status == F.lit("delivered"), F.lit(False)).alias("is_delivered"),
        F.coalesce(status == F.lit("canceled"), F.lit(False)).alias("is_canceled"),
    )


def stage_customers(raw: DataFrame) -> DataFrame:
    """One row per customer id; city lower case and state upper case, trimmed."""
    customers = latest_per_key(raw.where(F.col("customer_id").isNotNull()), ["customer_id"])
    return customers.select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        trim_lower("customer_city").alias("customer_city"),
        trim_upper("customer_state").alias("customer_state"),
    )


def stage_order_items(raw: DataFrame) -> DataFrame:
    """One row per (order, item number) with ``item_total`` = price + freight."""
    items = latest_per_key(raw.where(F.col("order_id").isNotNull()), ["order_id", "order_item_id"])
    return items.select(
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date",
        "price", "freight_value",
        (F.col("price") + F.col("freight_value")).cast("decimal(11,2)").alias("item_total"),
    )


def stage_order_payments(raw: DataFrame) -> DataFrame:
    """One row per (order, payment number); payment type trimmed and lower case."""
    payments = latest_per_key(
        raw.where(F.col("order_id").isNotNull()), ["order_id", "payment_sequential"]
    )
    return payments.select(
        "order_id", "payment_sequential",
        trim_lower("payment_type").alias("payment_type"),
        "payment_installments", "payment_value",
    )


def category_lookup(translation: DataFrame) -> DataFrame:
    """English name per cleaned category; repeated or conflicting rows resolve to the least."""
    return (
        translation.select(
            trim_lower("product_category_name").alias("category_key"),
            F.trim(F.col("product_category_name_english")).alias("category_english"),
        )
        .where(F.col("category_key").isNotNull())
        .groupBy("category_key")
        .agg(F.min("category_english").alias("category_english"))
    )


def stage_products(raw: DataFrame, translation: DataFrame) -> DataFrame:
    """One row per product with the cleaned category and its English name.

    The translation is a lookup of the category vocabulary, so it stays small
    whatever the data volume; the join is left to Spark, which broadcasts it
    when its measured size is under the broadcast threshold.
    """
    products = latest_per_key(raw.where(F.col("product_id").isNotNull()), ["product_id"])
    cleaned = products.withColumn("product_category_name", trim_lower("product_category_name"))
    joined = cleaned.join(
        category_lookup(translation),
        cleaned["product_category_name"] == F.col("category_key"),
        "left",
    )
    return joined.select(
        "product_id",
        "product_category_name",
        F.when(F.col("product_category_name").isNotNull(),
               F.coalesce(F.col("category_english"), F.col("product_category_name")))
        .alias("category_english"),
        "product_name_length", "product_description_length", "product_photos_qty",
        "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
    )


def stage_sellers(raw: DataFrame) -> DataFrame:
    """One row per seller id; city lower case and state upper case, trimmed."""
    sellers = latest_per_key(raw.where(F.col("seller_id").isNotNull()), ["seller_id"])
    return sellers.select(
        "seller_id",
        "seller_zip_code_prefix",
        trim_lower("seller_city").alias("seller_city"),
        trim_upper("seller_state").alias("seller_state"),
    )


def stage_demo_orders(raw: DataFrame) -> DataFrame:
    """The small shop's orders: rows without id dropped, nothing else removed.

    ``is_completed`` reads the raw status, so ``' Completed '`` is cleaned to
    ``completed`` but not flagged.  One ``select`` keeps the raw column in
    scope for the flag.
    """
    return raw.where(F.col("order_id").isNotNull()).select(
        "order_id",
        "customer_id",
        F.to_date("order_date").alias("order_date"),
        trim_lower("status").alias("status"),
        F.round(F.col("amount"), 2).cast("decimal(10,2)").alias("order_amount"),
        F.coalesce(F.col("status") == F.lit("completed"), F.lit(False)).alias("is_completed"),
    )


def stage_demo_customers(raw: DataFrame) -> DataFrame:
    """The small shop's customers: full name, normalised e-mail, start date."""
    return raw.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        "first_name",
        "last_name",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        trim_lower("email").alias("email"),
        F.to_date("created_at").alias("customer_since"),
    )
