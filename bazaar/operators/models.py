"""Fact, dimension and report models built from the staged tables.

Items and payments are rolled up to one row per order *before* they meet the
orders, so no join multiplies money.  All rollups are plain aggregates, which
Spark combines map-side before the shuffle, so a hot seller, product or person
never has to fit in one task.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions import ratio_half_up
from bazaar.functions.rows import left_join_on_nullable
from bazaar.operators import staging
from bazaar.schemas import REPORT_SCHEMA

MONEY = "decimal(18,2)"


def _zero():
    return F.lit(0).cast(MONEY)


def _dearest_first(value: str, sequence: str):
    # Sort key that puts the largest value first, nulls last, ties to the lowest sequence.
    return F.struct(F.col(value).isNull(), -F.col(value), F.col(sequence))


def order_item_rollup(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per order: item count, price and freight totals, category of the dearest item.

    ``items`` is :func:`stage_order_items`, ``products`` is :func:`stage_products`.
    The dearest item is picked during the aggregate; only that one product id
    per order is then joined to the catalogue, so the join handles one row per
    order instead of one per item.
    """
    per_order = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("total_items"),
        F.sum(F.coalesce(F.col("price"), F.lit(0))).cast(MONEY).alias("total_price"),
        F.sum(F.coalesce(F.col("freight_value"), F.lit(0))).cast(MONEY).alias("total_freight"),
        F.min_by("product_id", _dearest_first("price", "order_item_id")).alias("top_product_id"),
    )
    catalogue = products.select(
        F.col("product_id").alias("top_product_id"), F.col("category_english").alias("primary_category")
    )
    joined = left_join_on_nullable(per_order, catalogue, "top_product_id", "top_product_id", "order_id")
    return joined.select("order_id", "total_items", "total_price", "total_freight", "primary_category")


def with_item_totals(orders: DataFrame, rollup: DataFrame) -> DataFrame:
    """Staged orders (all columns) with item totals, order value and freight share.

    The fact table, the customer dimension and the report are all
    projections of this one join, so their plans share its shuffles.
    """
    joined = orders.join(rollup, "order_id", "left")
    total_price = F.coalesce(F.col("total_price"), _zero())
    total_freight = F.coalesce(F.col("total_freight"), _zero())
    value = (total_price + total_freight).cast(MONEY)
    return joined.select(
        *orders.columns,
        F.coalesce(F.col("total_items"), F.lit(0).cast("bigint")).alias("total_items"),
        total_price.alias("total_price"),
        total_freight.alias("total_freight"),
        value.alias("total_order_value"),
        "primary_category",
        ratio_half_up(total_freight * F.lit(100), value, 2, "decimal(9,2)").alias("freight_pct_of_order"),
    )


FACT_COLUMNS = ("order_id", "customer_id", "order_status", "ordered_at", "total_items", "total_price",
                "total_freight", "total_order_value", "primary_category", "freight_pct_of_order")


def order_facts(orders: DataFrame, rollup: DataFrame) -> DataFrame:
    """One row per staged order with item totals, order value and freight share."""
    return with_item_totals(orders, rollup).select(*FACT_COLUMNS)


def delivery_columns(fast_days: int = 7, normal_days: int = 14) -> list:
    """The four delivery columns, as expressions over a staged order row."""
    days = F.datediff(F.to_date("delivered_at"), F.to_date("ordered_at"))
    early = F.datediff(F.to_date("estimated_delivery_at"), F.to_date("delivered_at"))
    status = (F.when(early.isNull(), F.lit("Not Delivered"))
              .when(early >= 0, F.lit("On Time")).otherwise(F.lit("Late")))
    tier = (F.when(days.isNull(), F.lit("Not Delivered"))
            .when(days <= fast_days, F.lit("Fast"))
            .when(days <= normal_days, F.lit("Normal")).otherwise(F.lit("Slow")))
    return [days.alias("days_to_deliver"), early.alias("days_early_or_late"),
            status.alias("delivery_status"), tier.alias("delivery_speed_tier")]


def delivery_metrics(orders: DataFrame, fast_days: int = 7, normal_days: int = 14) -> DataFrame:
    """Delivery days, days early or late, on-time status and speed tier per order."""
    return orders.select("order_id", *delivery_columns(fast_days, normal_days))


def calendar_columns() -> list:
    """Year, month and weekday (0 Sunday to 6 Saturday) of ``ordered_at``."""
    return [F.year("ordered_at").alias("order_year"),
            F.month("ordered_at").alias("order_month_num"),
            (F.dayofweek("ordered_at") - 1).alias("order_day_of_week")]


def order_calendar(orders: DataFrame) -> DataFrame:
    """Calendar columns of each staged order's purchase time."""
    return orders.select("order_id", *calendar_columns())


def segment_of(order_count, repeat_from: int = 2, loyal_from: int = 3):
    return (F.when(order_count >= loyal_from, F.lit("Loyal"))
            .when(order_count >= repeat_from, F.lit("Repeat"))
            .otherwise(F.lit("One Time")))


def customer_dimension(customers: DataFrame, facts: DataFrame,
                       repeat_from: int = 2, loyal_from: int = 3) -> DataFrame:
    """One row per person with order count, spend, first and last order and segment.

    Orders reach a person through the staged customer row of their
    ``customer_id``; orders without one, or with a null person, are not counted.
    """
    linked = (
        facts.select("order_id", "customer_id", "ordered_at", "total_order_value")
        .join(customers.select("customer_id", "customer_unique_id"), "customer_id", "inner")
        .where(F.col("customer_unique_id").isNotNull())
    )
    per_person = linked.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_order_value").cast(MONEY).alias("total_spent"),
        F.min("ordered_at").alias("first_order_at"),
        F.max("ordered_at").alias("last_order_at"),
    )
    return per_person.withColumn(
        "customer_segment", segment_of(F.col("order_count"), repeat_from, loyal_from)
    )


def product_dimension(products: DataFrame, items: DataFrame) -> DataFrame:
    """One row per staged product with units sold and item revenue."""
    sold = items.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("units_sold"),
        F.sum(F.coalesce(F.col("price"), F.lit(0))).cast(MONEY).alias("revenue"),
    )
    return products.select(
        "product_id", "product_category_name", "category_english", "product_weight_g"
    ).join(sold, "product_id", "left").select(
        "product_id", "product_category_name", "category_english", "product_weight_g",
        F.coalesce(F.col("units_sold"), F.lit(0).cast("bigint")).alias("units_sold"),
        F.coalesce(F.col("revenue"), _zero()).alias("revenue"),
    )


def seller_dimension(sellers: DataFrame, items: DataFrame) -> DataFrame:
    """One row per staged seller with distinct orders, items and item revenue.

    Distinct orders per seller come from a two-level aggregate: first one row
    per (seller, order), then a count per seller.  Both levels combine
    map-side, so the seller holding a tenth of all items is spread over many
    tasks rather than counted in one.
    """
    per_pair = items.where(F.col("seller_id").isNotNull()).groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(F.coalesce(F.col("price"), F.lit(0))).alias("revenue"),
    )
    per_seller = per_pair.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("items").alias("items"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
    )
    return sellers.select("seller_id", "seller_city", "seller_state").join(
        per_seller, "seller_id", "left"
    ).select(
        "seller_id", "seller_city", "seller_state",
        F.coalesce(F.col("orders"), F.lit(0).cast("bigint")).alias("orders"),
        F.coalesce(F.col("items"), F.lit(0).cast("bigint")).alias("items"),
        F.coalesce(F.col("revenue"), _zero()).alias("revenue"),
    )


def payment_dimension(payments: DataFrame) -> DataFrame:
    """One row per paid order: payment count, total and type of the largest payment."""
    return payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum(F.coalesce(F.col("payment_value"), F.lit(0))).cast(MONEY).alias("total_payment_value"),
        F.min_by("payment_type", _dearest_first("payment_value", "payment_sequential"))
        .alias("primary_payment_type"),
    )


def with_payment_totals(orders: DataFrame, payment_dim: DataFrame) -> DataFrame:
    """Orders (all columns) with the total and main type of their payments; nulls where nothing was paid."""
    return orders.join(payment_dim.select("order_id", "total_payment_value", "primary_payment_type"), "order_id", "left")


REPORT_COLUMNS = tuple(REPORT_SCHEMA.fieldNames())


def order_report(facts: DataFrame, customers: DataFrame, customer_dim: DataFrame,
                 fast_days: int = 7, normal_days: int = 14) -> DataFrame:
    """The one-row-per-order report: every join is many-to-one on a unique key.

    ``facts`` are staged orders with item and payment totals
    (:func:`with_item_totals`, :func:`with_payment_totals`).  Delivery and
    calendar columns are computed in place.  The person's segment joins the
    short customer rows first, so the wide order rows move only once, by
    ``customer_id``.
    """
    cust_cols = customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state")
    seg_cols = customer_dim.select("customer_unique_id", "customer_segment")
    # Customers without a person all share the null key; spread them by customer id.
    with_segment = left_join_on_nullable(cust_cols, seg_cols, "customer_unique_id",
                                         "customer_unique_id", "customer_id")
    joined = facts.join(with_segment, "customer_id", "left")
    return joined.select(
        "order_id", "customer_id", "customer_unique_id", "customer_city", "customer_state",
        "customer_segment", "order_status", "ordered_at", "approved_at", "shipped_at",
        "delivered_at", "estimated_delivery_at", "is_delivered", "is_canceled",
        *delivery_columns(fast_days, normal_days),
        "total_items", "total_price", "total_freight", "total_order_value", "primary_category",
        "primary_payment_type",
        F.coalesce(F.col("total_payment_value"), _zero()).alias("total_payment_value"),
        "freight_pct_of_order", *calendar_columns(),
    )


class ReportModels:
    """Every staged and modelled DataFrame of one report build.

    Each table's plan is built on first use and kept, so a query that needs
    only the report never builds the plans of the other dimensions.
    """

    def __init__(self, raw, fast_days: int = 7, normal_days: int = 14,
                 repeat_from: int = 2, loyal_from: int = 3):
        self._raw = raw
        self._params = (fast_days, normal_days, repeat_from, loyal_from)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stage_orders(self._raw["shop_orders"])

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stage_customers(self._raw["shop_customers"])

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stage_order_items(self._raw["order_lines"])

    @cached_property
    def stg_order_payments(self) -> DataFrame:
        return staging.stage_order_payments(self._raw["order_payments"])

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stage_products(self._raw["products"], self._raw["category_translation"])

    @cached_property
    def stg_sellers(self) -> DataFrame:
        return staging.stage_sellers(self._raw["sellers"])

    @cached_property
    def item_rollup(self) -> DataFrame:
        return order_item_rollup(self.stg_order_items, self.stg_products)

    @cached_property
    def enriched_orders(self) -> DataFrame:
        return with_item_totals(self.stg_orders, self.item_rollup)

    @cached_property
    def fct_shop_orders(self) -> DataFrame:
        return self.enriched_orders.select(*FACT_COLUMNS)

    @cached_property
    def dim_customers(self) -> DataFrame:
        _, _, repeat_from, loyal_from = self._params
        return customer_dimension(self.stg_customers, self.enriched_orders, repeat_from, loyal_from)

    @cached_property
    def dim_products(self) -> DataFrame:
        return product_dimension(self.stg_products, self.stg_order_items)

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return seller_dimension(self.stg_sellers, self.stg_order_items)

    @cached_property
    def dim_payments(self) -> DataFrame:
        return payment_dimension(self.stg_order_payments)

    @cached_property
    def rpt_orders(self) -> DataFrame:
        fast_days, normal_days, _, _ = self._params
        return order_report(with_payment_totals(self.enriched_orders, self.dim_payments), self.stg_customers,
                            self.dim_customers, fast_days, normal_days)

    TABLE_NAMES = ("stg_orders", "stg_customers", "stg_order_items", "stg_order_payments",
                   "stg_products", "stg_sellers", "fct_shop_orders", "dim_customers",
                   "dim_products", "dim_sellers", "dim_payments", "rpt_orders")

    def tables(self) -> dict[str, DataFrame]:
        """The twelve tables a build publishes, by table name."""
        return {n: getattr(self, n) for n in self.TABLE_NAMES}


def build_report_models(raw, fast_days: int = 7, normal_days: int = 14, repeat_from: int = 2,
                        loyal_from: int = 3) -> ReportModels:
    """Stage the seven order-domain feeds and model them, lazily.

    ``raw`` maps table names to raw DataFrames (a dict or
    :class:`bazaar.sources.tables.RawTables`).
    """
    return ReportModels(raw, fast_days, normal_days, repeat_from, loyal_from)
