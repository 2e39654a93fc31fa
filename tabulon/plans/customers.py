"""Who the shop's customers are and what they buy: duplicate accounts, scores, products bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.functions.calendar import year_month
from tabulon.operators.components import connected_components
from tabulon.operators.pairs import pairs_in_common
from tabulon.operators.running import running_totals
from tabulon.session import work_dir
from tabulon.sources.tables import load

# Customers are scored from 1 to this.
BEST_SCORE = 5


def _tidy(name: str) -> Column:
    return F.lower(F.trim(name))


def duplicate_customer_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that chains of shared phone numbers, or of shared names and cities, join into one customer.

    Phone numbers are compared exactly; first name, last name and city must
    all agree, without case and outer spaces.  Missing and blank values agree
    with nothing.  Each account is tied to the smallest id with the same
    value, so a number shared by thousands makes one link per account.
    """
    accounts = load(spark, root, "shop_customers")
    named = (F.trim("first_name") != "") & (F.trim("last_name") != "") & (F.trim("city") != "")
    values = F.array(F.when(F.trim("phone_number") != "", F.array("phone_number")),
                     F.when(named, F.array(_tidy("first_name"), _tidy("last_name"), _tidy("city"))))
    held = accounts.select("id", F.explode(values).alias("value")).where(F.col("value").isNotNull())
    smallest = held.groupBy("value").agg(F.min("id").alias("smallest"))
    links = held.join(smallest, "value").where("id != smallest")
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("smallest").alias("b")))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(F.col("node").alias("id"), F.col("component").alias("group_id"),
                                                  "group_size")


DUPLICATE_CUSTOMER_ACCOUNTS_SQL = """
WITH RECURSIVE held AS (
  SELECT DISTINCT id, 'phone ' || phone_number AS value FROM shop_customers WHERE trim(phone_number) <> ''
  UNION
  SELECT DISTINCT id, 'name ' || lower(trim(first_name)) || chr(0) || lower(trim(last_name)) || chr(0)
                      || lower(trim(city))
  FROM shop_customers WHERE trim(first_name) <> '' AND trim(last_name) <> '' AND trim(city) <> ''
), links AS (
  SELECT DISTINCT a.id AS a, b.id AS b FROM held a JOIN held b USING (value)
), reached AS (
  SELECT a AS id, a AS other FROM links
  UNION
  SELECT reached.id, links.b FROM reached JOIN links ON links.a = reached.other
), groups AS (
  SELECT id, min(other) AS group_id FROM reached GROUP BY id
)
SELECT id, group_id, group_size
FROM groups JOIN (SELECT group_id, count(*) AS group_size FROM groups GROUP BY group_id) USING (group_id)
WHERE group_size > 1
"""


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Buying customers with scores from 1 to 5 for how recently, how often and for how much they ordered.

    A score is 1 + floor(5 * share of customers who are strictly worse), so
    equal customers score alike.  Customers are counted per value and the
    counts added up in order of value.  The lowest value of each score, at
    most 15 numbers, then scores every customer.
    """
    work_dir(spark)
    customers = (load(spark, root, "shop_orders").where(F.col("cust_id").isNotNull())
                 .groupBy("cust_id").agg(F.max("order_date").alias("last_order_date"),
                                         F.count(F.lit(1)).alias("order_count"),
                                         F.coalesce(F.sum("total_order_cost"), F.lit(0)).alias("total_spent"))
                 .checkpoint())
    measures = {"recency_score": F.unix_date("last_order_date").cast("long"), "frequency_score": F.col("order_count"),
                "monetary_score": F.col("total_spent")}
    values = customers.select(F.inline(F.array(*[F.struct(F.lit(name).alias("measure"), value.alias("value"),
                                                          F.lit(1).alias("customers"))
                                                 for name, value in measures.items()])))
    number = max(1, customers.count())
    lowest = (running_totals(values, "value", ["customers"], within=["measure"])
              .groupBy("measure", F.expr(f"1 + {BEST_SCORE} * (customers_so_far - customers) div {number}")
                       .alias("score"))
              .agg(F.min("value").alias("value")).collect())

    def score(name: str) -> Column:
        reached = [F.when(measures[name] >= row.value, row.score) for row in lowest if row.measure == name]
        return F.greatest(F.lit(1), F.lit(1), *reached).cast("int").alias(name)

    return customers.select("*", *map(score, measures))


CUSTOMER_RFM_SCORES_SQL = """
WITH customers AS (
  SELECT cust_id, max(order_date) AS last_order_date, count(*) AS order_count,
         coalesce(sum(total_order_cost), 0)::BIGINT AS total_spent
  FROM shop_orders WHERE cust_id IS NOT NULL GROUP BY cust_id
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM customers
"""


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that the same customers bought, and how much more often than chance (``lift``)."""
    bought = (load(spark, root, "shop_orders").where(F.col("cust_id").isNotNull() & F.col("product_id").isNotNull())
              .select("cust_id", "product_id").distinct())
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    customers = bought.agg(F.countDistinct("cust_id")).scalar()
    pairs = pairs_in_common(bought, "cust_id", "product_id")
    lift = ((F.col("owners") * customers).cast("double") / (F.col("buyers_a") * F.col("buyers_b")).cast("double"))
    return (pairs.join(buyers.toDF("item_a", "buyers_a"), "item_a").join(buyers.toDF("item_b", "buyers_b"), "item_b")
            .select(F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"),
                    F.col("owners").alias("customers_both"), lift.alias("lift")))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH bought AS (SELECT DISTINCT cust_id, product_id FROM shop_orders WHERE cust_id IS NOT NULL),
     buyers AS (SELECT product_id, count(*) AS buyers FROM bought GROUP BY product_id),
     pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS customers_both
               FROM bought a JOIN bought b ON a.cust_id = b.cust_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, customers_both,
       (customers_both * (SELECT count(DISTINCT cust_id) FROM bought))::DOUBLE / (a.buyers * b.buyers)::DOUBLE AS lift
FROM pairs JOIN buyers a ON a.product_id = product_a JOIN buyers b ON b.product_id = product_b
"""


def order_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the customers who first ordered in a month, how many ordered in that and each later month."""
    months = (load(spark, root, "shop_orders").where(F.col("cust_id").isNotNull())
              .select("cust_id", F.trunc("order_date", "month").alias("month")).distinct())
    since_first = months.withColumn("cohort", F.min("month").over(Window.partitionBy("cust_id")))
    # At most one row per cohort and month is left for the second window.
    return (since_first.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active_customers"))
            .withColumn("cohort_size", F.max("active_customers").over(Window.partitionBy("cohort")))
            .select(year_month("cohort").alias("cohort_month"),
                    F.months_between("month", "cohort").cast("int").alias("months_since"),
                    "active_customers", "cohort_size",
                    (F.col("active_customers") / F.col("cohort_size")).alias("retention")))


ORDER_COHORT_RETENTION_SQL = """
WITH months AS (SELECT DISTINCT cust_id, date_trunc('month', order_date) AS month
                FROM shop_orders WHERE cust_id IS NOT NULL),
     cohorts AS (SELECT cust_id, min(month) AS cohort FROM months GROUP BY cust_id),
     sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, datediff('month', cohort, month)::INTEGER AS months_since,
       count(*) AS active_customers, cohort_size, count(*)::DOUBLE / cohort_size AS retention
FROM months JOIN cohorts USING (cust_id) JOIN sizes USING (cohort) GROUP BY cohort, month, cohort_size
"""
