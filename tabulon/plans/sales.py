"""What sells: totals at every level, recommendations and a demand forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.functions.calendar import year_month
from tabulon.operators.pairs import pairs_in_common
from tabulon.operators.sizing import broadcast_if_small
from tabulon.sources.tables import load

RECOMMENDED = 5
# Likenesses that one task sums up into scores, so that they fit its memory.
TASK_LIKENESSES = 5_000_000
# Months before the forecast one that it is learnt from, at most.
FORECAST_MONTHS = 24


def sales_totals_all_levels(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue and buying customers by city, product and month, with all subtotals and the grand total.

    Orders are summed per customer first, so the eight levels multiply those
    sums and not the orders.
    """
    cities = load(spark, root, "shop_customers").groupBy("id").agg(F.min("city").alias("city"))
    orders = load(spark, root, "shop_orders")
    revenue = F.col("units_sold").cast("long") * F.col("cost_in_dollars")
    per_customer = (orders.groupBy("cust_id", "product_id", year_month("order_date").alias("year_month"))
                    .agg(F.count(F.lit(1)).alias("orders"), F.sum(revenue).alias("revenue"))
                    .join(cities, F.col("cust_id") == F.col("id"), "left"))
    levels = ["city", "product_id", "year_month"]
    return (per_customer.cube(*levels)
            .agg(*[(F.grouping(name) == 0).alias(f"by_{name}") for name in levels],
                 F.sum("orders").alias("order_count"), F.sum("revenue").alias("revenue"),
                 F.countDistinct("cust_id").alias("customer_count"))
            .select("by_city", F.col("by_product_id").alias("by_product"), F.col("by_year_month").alias("by_month"),
                    *levels, "order_count", "revenue", "customer_count"))


SALES_TOTALS_ALL_LEVELS_SQL = """
WITH cities AS (SELECT id, min(city) AS city FROM shop_customers GROUP BY id),
     sales AS (SELECT o.*, city, strftime(order_date, '%Y-%m') AS year_month
               FROM shop_orders o LEFT JOIN cities ON id = cust_id)
SELECT grouping(city) = 0 AS by_city, grouping(product_id) = 0 AS by_product, grouping(year_month) = 0 AS by_month,
       city, product_id, year_month, count(*) AS order_count,
       sum(units_sold::BIGINT * cost_in_dollars)::BIGINT AS revenue, count(DISTINCT cust_id) AS customer_count
FROM sales GROUP BY CUBE (city, product_id, year_month)
"""


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """For every customer the five unbought products that are most like those they bought.

    Two products are alike as far as the same customers buy them: buyers of
    both by the root of the product of each one's buyers.

    There are many more scores than orders.  So all orders of a customer go to
    one task, which scores the products and keeps the best; the likenesses come
    to it by broadcast, unless there are too many of them.
    """
    orders = load(spark, root, "shop_orders").where("cust_id IS NOT NULL AND product_id IS NOT NULL").select("cust_id", "product_id")
    bought = orders.distinct()
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    likeness = F.col("owners") / F.sqrt(F.col("buyers_a").cast("double") * F.col("buyers_b"))
    pairs = (pairs_in_common(bought, "cust_id", "product_id")
             .join(buyers.toDF("item_a", "buyers_a"), "item_a").join(buyers.toDF("item_b", "buyers_b"), "item_b")
             .withColumn("likeness", likeness))
    # A product without a likeness to itself marks those already bought.
    alike = broadcast_if_small(
        pairs.select(F.explode(F.array(
            F.struct(F.col("item_a").alias("product_id"), F.col("item_b").alias("other"), "likeness", F.col("buyers_a").alias("buyers")),
            F.struct(F.col("item_b").alias("product_id"), F.col("item_a").alias("other"), "likeness", F.col("buyers_b").alias("buyers"))))
            .alias("pair")).select("pair.*")
        .unionByName(buyers.select("product_id", F.col("product_id").alias("other"), F.lit(None).cast("double").alias("likeness"),
                                   "buyers")))
    likenesses = alike.agg(F.sum("buyers")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, 1 + likenesses // TASK_LIKENESSES)
    scores = (orders.repartition(tasks, "cust_id").distinct().join(alike, "product_id")
              .groupBy("cust_id", F.col("other").alias("product_id"))
              .agg(F.round(F.sum("likeness"), 6).alias("score"), F.count_if(F.col("likeness").isNull()).alias("bought"))
              .where("score > 0 AND bought = 0"))
    best = Window.partitionBy("cust_id").orderBy(F.col("score").desc(), "product_id")
    return (scores.withColumn("place", F.row_number().over(best)).where(F.col("place") <= RECOMMENDED)
            .select("cust_id", "place", "product_id", "score"))


PRODUCT_RECOMMENDATIONS_SQL = """
WITH bought AS (SELECT DISTINCT cust_id, product_id FROM shop_orders WHERE cust_id IS NOT NULL),
     buyers AS (SELECT product_id, count(*) AS buyers FROM bought GROUP BY product_id),
     alike AS (SELECT a.product_id, b.product_id AS other, count(*) / sqrt(p.buyers::DOUBLE * q.buyers) AS likeness
               FROM bought a JOIN bought b ON a.cust_id = b.cust_id AND a.product_id <> b.product_id
               JOIN buyers p ON p.product_id = a.product_id JOIN buyers q ON q.product_id = b.product_id
               GROUP BY a.product_id, b.product_id, p.buyers, q.buyers),
     scores AS (SELECT cust_id, other AS product_id, round(sum(likeness), 6) AS score
                FROM bought JOIN alike USING (product_id) GROUP BY cust_id, other)
SELECT cust_id, row_number() OVER (PARTITION BY cust_id ORDER BY score DESC, product_id)::INTEGER AS place,
       product_id, score
FROM scores ANTI JOIN bought USING (cust_id, product_id) WHERE score > 0 QUALIFY place <= 5
"""


def product_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Units of each product forecast for the latest month and the one after it, next to those sold.

    A forecast is the product's mean over the (at most 24) months before,
    months without a sale counting as 0, so it uses nothing of its own month.
    """
    month = F.trunc("order_date", "month")
    orders = load(spark, root, "shop_orders").where("product_id IS NOT NULL")
    monthly = (orders.groupBy("product_id", month.alias("month"))
               .agg(F.coalesce(F.sum("units_sold"), F.lit(0)).alias("units")))
    first, latest = (orders.agg(edge(month)).scalar() for edge in (F.min, F.max))
    # Every month goes to the forecasts it belongs to, so each product is summed in one aggregate.
    ahead = F.explode(F.array(F.lit(0), F.lit(1))).alias("ahead")
    target = F.add_months(latest, F.col("ahead"))
    age = F.months_between(target, F.col("month"))
    known = F.least(F.lit(FORECAST_MONTHS), F.months_between(target, first))
    return (monthly.select("*", ahead).groupBy("product_id", "ahead")
            .agg(F.sum(F.when((age >= 1) & (age <= FORECAST_MONTHS), F.col("units"))).alias("before"),
                 F.sum(F.when(age == 0, F.col("units"))).alias("sold"))
            .select("product_id", year_month(target).alias("year_month"),
                    F.when(known > 0, F.greatest(F.lit(0.0), F.coalesce("before", F.lit(0)) / known)).otherwise(0.0)
                    .alias("units_forecast"),
                    F.when(F.col("ahead") == 0, F.coalesce("sold", F.lit(0))).alias("units_sold")))
