"""What sells, and what sells together: product rankings and category pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions import ratio_half_up

MONEY = "decimal(18,2)"


def product_sales_ranking(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Products ranked by item revenue and by units within each category and month.

    Ties go to the other measure, then to the smaller product id.  Products without a
    category form a group of their own.  A category may hold most products, so none is
    sorted in one task: a product's rank is the number of products in better cells of
    (units, whole revenue), counted on the few cells, plus its place within its cell.
    """
    month = orders.select("order_id", F.year("ordered_at").alias("order_year"), F.month("ordered_at").alias("order_month_num"))
    sold = (items.join(month, "order_id").groupBy("product_id", "order_year", "order_month_num")
            .agg(F.count(F.lit(1)).alias("units"), F.sum(F.coalesce("price", F.lit(0))).cast(MONEY).alias("revenue")))
    sold = (sold.join(products.select("product_id", F.col("category_english").alias("category")), "product_id")
            .withColumn("whole", F.floor("revenue").cast("bigint")))
    group = ["category", "order_year", "order_month_num"]
    cells = sold.groupBy(*group, "units", "whole").agg(F.count(F.lit(1)).alias("n"))
    richer = Window.partitionBy(*group).orderBy(F.desc("whole")).rangeBetween(Window.unboundedPreceding, -1)
    larger = (Window.partitionBy(*group).orderBy(F.desc("units"), F.desc("whole"))
              .rowsBetween(Window.unboundedPreceding, -1))
    ahead = cells.select(*[F.col(c).alias(f"cell_{c}") for c in [*group, "units", "whole"]],
                         F.coalesce(F.sum("n").over(richer), F.lit(0)).alias("richer"),
                         F.coalesce(F.sum("n").over(larger), F.lit(0)).alias("larger"))
    same = F.lit(True)
    for c in [*group, "units", "whole"]:
        same = same & F.col(c).eqNullSafe(F.col(f"cell_{c}"))
    by_revenue = Window.partitionBy(*group, "whole").orderBy(F.desc("revenue"), F.desc("units"), "product_id")
    by_units = Window.partitionBy(*group, "units", "whole").orderBy(F.desc("revenue"), "product_id")
    return sold.join(ahead, same).select(
        *group, "product_id", "units", "revenue",
        (F.col("richer") + F.row_number().over(by_revenue)).cast("int").alias("revenue_rank"),
        (F.col("larger") + F.row_number().over(by_units)).cast("int").alias("units_rank"))


def category_affinity(items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of categories that the same persons buy, and how much more often than by chance (``lift``).

    Each person becomes the set of categories they bought, and equal sets are counted
    together.  Pairs are formed within those distinct sets, whose size is bounded by the
    number of categories, never between the purchases themselves.
    """
    persons = (orders.select("order_id", "customer_id")
               .join(customers.where(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id"), "customer_id"))
    bought = (items.select("order_id", "product_id").distinct().join(persons, "order_id")
              .join(products.where(F.col("category_english").isNotNull()).select("product_id", "category_english"), "product_id"))
    sets = (bought.groupBy("customer_unique_id").agg(F.sort_array(F.collect_set("category_english")).alias("categories"))
            .groupBy("categories").agg(F.count(F.lit(1)).alias("n")))
    single = sets.select(F.explode("categories").alias("category"), "n").groupBy("category").agg(F.sum("n").alias("persons"))
    pairs = (sets.select("n", "categories", F.posexplode("categories").alias("place", "category_a"))
             .select("n", "category_a", F.explode(F.expr("slice(categories, place + 2, size(categories))")).alias("category_b"))
             .groupBy("category_a", "category_b").agg(F.sum("n").alias("persons_both")))
    total = sets.agg(F.sum("n").alias("everyone"))
    found = (pairs.join(single.select(F.col("category").alias("category_a"), F.col("persons").alias("persons_a")), "category_a")
             .join(single.select(F.col("category").alias("category_b"), F.col("persons").alias("persons_b")), "category_b")
             .join(total))  # one row

    def exact(name: str) -> F.Column:
        return F.col(name).cast("decimal(13,0)")

    lift = ratio_half_up(exact("persons_both") * exact("everyone"), exact("persons_a") * exact("persons_b"), 4, "decimal(18,4)")
    return found.select("category_a", "category_b", "persons_both", "persons_a", "persons_b", lift.alias("lift"))
