"""Merging a later batch of raw rows into the published order report.

A batch can change earlier orders: late items or payments change their
totals, a late customer row changes who bought them, and a person's new
order changes the segment of all their earlier orders.  The merge therefore
works out the *affected* orders, closed over persons, recomputes exactly
those report rows from the raw tables restricted to them, and replaces them
in the report.  Unaffected rows are carried over untouched; merging the same
batch twice yields the same report.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.operators import models as MO
from bazaar.functions import trim_lower
from bazaar.operators import staging as ST
from bazaar.sources.tables import stored_table


def _ids(df: DataFrame, col: str, alias: str = "order_id") -> DataFrame:
    return df.where(F.col(col).isNotNull()).select(F.col(col).alias(alias)).distinct()


def affected_orders(raw: Mapping[str, DataFrame], batch: Mapping[str, DataFrame],
                    current: DataFrame | None) -> DataFrame:
    """Order ids whose report row may differ after the batch, closed over persons.

    ``raw`` holds all rows (earlier loads and the batch), ``batch`` only the
    batch, ``current`` the report before the merge.  Links of untouched
    orders come from the current report, so only the touched orders are
    re-staged; nothing re-deduplicates the whole order history.  The ids are
    stored, as every later step of the merge starts from them.
    """
    batch_orders = batch["shop_orders"].where(F.col("order_id").isNotNull())
    known_links = (current.select("order_id", "customer_id") if current is not None
                   else batch_orders.select("order_id", "customer_id").where(F.lit(False)))
    links = known_links.unionByName(batch_orders.select("order_id", "customer_id"))
    touched = (
        _ids(batch_orders, "order_id")
        .union(_ids(batch["order_lines"], "order_id"))
        .union(_ids(batch["order_payments"], "order_id"))
        .union(links.join(_ids(batch["shop_customers"], "customer_id", "customer_id"), "customer_id")
               .select("order_id"))
    )
    changed_products = []
    if "products" in batch:
        changed_products.append(_ids(batch["products"], "product_id", "product_id"))
    if "category_translation" in batch:  # a late translation renames the category of known products
        name = trim_lower("product_category_name").alias("category")
        renamed = batch["category_translation"].select(name).distinct()
        changed_products.append(_ids(raw["products"].select("product_id", name).join(renamed, "category", "left_semi"),
                                     "product_id", "product_id"))
    for changed in changed_products:
        touched = touched.union(raw["order_lines"].join(changed, "product_id").select("order_id"))
    touched = stored_table(touched.distinct())

    # The touched orders' links after the batch: re-stage only their rows.
    new_orders = ST.stage_orders(raw["shop_orders"].join(touched, "order_id", "left_semi"))
    new_customer_ids = new_orders.select("customer_id").distinct()
    new_customers = ST.stage_customers(
        raw["shop_customers"].join(new_customer_ids, "customer_id", "left_semi"))
    new_persons = (new_orders.join(new_customers, "customer_id").select("customer_unique_id")
                   .where(F.col("customer_unique_id").isNotNull()))
    persons = new_persons
    if current is not None:
        persons = persons.union(current.join(touched, "order_id").select("customer_unique_id")
                                .where(F.col("customer_unique_id").isNotNull()))
        same_person = current.join(persons.distinct(), "customer_unique_id").select("order_id")
        touched = touched.union(same_person)
    return stored_table(touched.distinct())


def recompute_rows(raw: Mapping[str, DataFrame], affected: DataFrame) -> DataFrame:
    """Report rows of the affected orders, built from raw rows restricted to them."""
    orders = raw["shop_orders"].join(affected, "order_id", "left_semi")
    customer_ids = orders.select("customer_id").distinct()
    restricted = {
        "shop_orders": orders,
        "shop_customers": raw["shop_customers"].join(customer_ids, "customer_id", "left_semi"),
        "order_lines": raw["order_lines"].join(affected, "order_id", "left_semi"),
        "order_payments": raw["order_payments"].join(affected, "order_id", "left_semi"),
        "products": raw["products"],
        "category_translation": raw["category_translation"],
    }
    return MO.build_report_models(restricted).rpt_orders


def merged_parts(current: DataFrame, raw: Mapping[str, DataFrame],
                 batch: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The report after a merge in two parts: rows that the batch leaves alone, and rows built anew."""
    affected = affected_orders(raw, batch, current)
    kept = current.join(affected, "order_id", "left_anti")
    return kept, recompute_rows(raw, affected).select(*MO.REPORT_COLUMNS)


def merge_report(current: DataFrame | None, raw: Mapping[str, DataFrame],
                 batch: Mapping[str, DataFrame]) -> DataFrame:
    """The report after merging ``batch``: unaffected rows kept, affected rows rebuilt."""
    if current is None:
        return MO.build_report_models(raw).rpt_orders
    kept, rebuilt = merged_parts(current, raw, batch)
    return kept.unionByName(rebuilt)
