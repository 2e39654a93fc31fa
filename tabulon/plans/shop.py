"""Web-shop reports over ``shop_customers`` and ``shop_orders``.

Orders reference customers through ``cust_id = id``.  Customer rows may be
exact repeats; a repeated customer row pairs with its orders again, as a
join does.  Names and item details are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.calendar import year_month
from tabulon.functions.numeric import widened_product
from tabulon.functions.ordering import ascending, descending
from tabulon.operators.averages import joined_group_mean
from tabulon.operators.counts import counts_by, distinct_per_period
from tabulon.operators.extremes import top_k
from tabulon.operators.listings import pair_with_children, rows_with_matching_child
from tabulon.sources.tables import load

CUSTOMER_COLUMNS = ["id", "first_name", "last_name", "city", "address", "phone_number",
                    "signup_year", "notice_preference", "provided_email"]

# First names whose orders are listed, compared case-sensitively.
NAMED_CUSTOMERS = ("Jill", "Eva")

# Half-year window of the revenue ranking, both days included.
REVENUE_PERIOD = ("2022-01-01", "2022-06-30")
TOP_PRODUCTS = 5

# Item name whose buyers are listed, compared exactly.
LISTED_ITEM = "Coat"


def _revenue():
    return widened_product("units_sold", "cost_in_dollars")


def customer_order_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every customer row with each of its orders' details; NULL details if none.

    Sorted by first name, then details, NULLs last, byte order.
    """
    customers = load(spark, root, "shop_customers")
    orders = load(spark, root, "shop_orders")
    pairs = pair_with_children(customers, orders, "id", "cust_id",
                               ["first_name", "last_name", "city", "order_details"])
    return pairs.orderBy(ascending("first_name"), ascending("order_details"),
                         ascending("last_name"), ascending("city"))


CUSTOMER_ORDER_LISTING_SQL = """
SELECT c.first_name, c.last_name, c.city, o.order_details
FROM shop_customers c LEFT JOIN shop_orders o ON c.id = o.cust_id
ORDER BY c.first_name NULLS LAST, o.order_details NULLS LAST, c.last_name NULLS LAST, c.city NULLS LAST
"""


def _named_customer_orders(spark: SparkSession, root: str, keep_childless: bool) -> DataFrame:
    customers = load(spark, root, "shop_customers")
    orders = load(spark, root, "shop_orders")
    pairs = pair_with_children(customers, orders, "id", "cust_id",
                               ["id", "first_name", "order_date", "order_details", "total_order_cost"],
                               keep_childless=keep_childless,
                               parent_filter=F.col("first_name").isin(*NAMED_CUSTOMERS))
    ordered = pairs.orderBy(ascending("id"), ascending("order_date"), ascending("order_details"),
                            ascending("total_order_cost"))
    return ordered.select("first_name", "order_date", "order_details", "total_order_cost")


def orders_for_named_customers(spark: SparkSession, root: str) -> DataFrame:
    """Orders of customers named exactly Jill or Eva, sorted by customer id (not output)."""
    return _named_customer_orders(spark, root, keep_childless=False)


ORDERS_FOR_NAMED_CUSTOMERS_SQL = """
SELECT c.first_name, o.order_date, o.order_details, o.total_order_cost
FROM shop_customers c JOIN shop_orders o ON c.id = o.cust_id
WHERE c.first_name IN ('Jill', 'Eva')
ORDER BY c.id, o.order_date NULLS LAST, o.order_details NULLS LAST, o.total_order_cost NULLS LAST
"""


def orders_for_named_customers_all(spark: SparkSession, root: str) -> DataFrame:
    """The Jill and Eva order listing, keeping those customers without orders (NULL order columns)."""
    return _named_customer_orders(spark, root, keep_childless=True)


ORDERS_FOR_NAMED_CUSTOMERS_ALL_SQL = """
SELECT c.first_name, o.order_date, o.order_details, o.total_order_cost
FROM shop_customers c LEFT JOIN shop_orders o ON c.id = o.cust_id
WHERE c.first_name IN ('Jill', 'Eva')
ORDER BY c.id, o.order_date NULLS LAST, o.order_details NULLS LAST, o.total_order_cost NULLS LAST
"""


def _city_avg(spark: SparkSession, root: str, keep_empty_groups: bool) -> DataFrame:
    customers = load(spark, root, "shop_customers")
    orders = load(spark, root, "shop_orders")
    return joined_group_mean(orders, customers, "cust_id", "id", "city", "total_order_cost",
                             "avg_order_cost", keep_empty_groups=keep_empty_groups)


def city_avg_order_cost(spark: SparkSession, root: str) -> DataFrame:
    """Mean order cost per customer city over matched orders, highest first (NULL first)."""
    return _city_avg(spark, root, False).orderBy(descending("avg_order_cost"), ascending("city"))


CITY_AVG_ORDER_COST_SQL = """
SELECT c.city, sum(o.total_order_cost)::DOUBLE / count(o.total_order_cost)::DOUBLE AS avg_order_cost
FROM shop_orders o JOIN shop_customers c ON o.cust_id = c.id
GROUP BY c.city
ORDER BY avg_order_cost DESC NULLS FIRST, c.city NULLS LAST
"""


def city_avg_order_cost_all_cities(spark: SparkSession, root: str) -> DataFrame:
    """Mean order cost per customer city, keeping cities whose customers never ordered. Unsorted."""
    return _city_avg(spark, root, True)


CITY_AVG_ORDER_COST_ALL_CITIES_SQL = """
SELECT c.city, sum(o.total_order_cost)::DOUBLE / count(o.total_order_cost)::DOUBLE AS avg_order_cost
FROM shop_customers c LEFT JOIN shop_orders o ON o.cust_id = c.id
GROUP BY c.city
"""


def top_products_revenue_h1(spark: SparkSession, root: str) -> DataFrame:
    """The five products with the highest revenue (units x unit cost) ordered 2022-01-01..2022-06-30.

    A product whose rows all lack a factor has NULL revenue, which sorts
    first; ties at the cut go to the lower product id.
    """
    start, end = REVENUE_PERIOD
    orders = load(spark, root, "shop_orders")
    in_period = orders.where(F.col("order_date").between(F.lit(start).cast("date"),
                                                         F.lit(end).cast("date")))
    revenue = in_period.groupBy("product_id").agg(F.sum(_revenue()).alias("total_revenue"))
    return top_k(revenue, [descending("total_revenue"), ascending("product_id")], TOP_PRODUCTS)


TOP_PRODUCTS_REVENUE_H1_SQL = """
SELECT product_id, sum(units_sold::BIGINT * cost_in_dollars::BIGINT)::BIGINT AS total_revenue
FROM shop_orders
WHERE order_date BETWEEN DATE '2022-01-01' AND DATE '2022-06-30'
GROUP BY product_id
ORDER BY total_revenue DESC NULLS FIRST, product_id
LIMIT 5
"""


def customers_email_missing_cities(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cities of 2016 sign-ups who prefer ``email`` notices but gave no email address."""
    customers = load(spark, root, "shop_customers")
    chosen = customers.where((F.col("signup_year") == 2016)
                             & (F.col("notice_preference") == "email")
                             & (F.col("provided_email") == F.lit(False)))
    return chosen.select("city").distinct()


CUSTOMERS_EMAIL_MISSING_CITIES_SQL = """
SELECT DISTINCT city FROM shop_customers
WHERE signup_year = 2016 AND notice_preference = 'email' AND provided_email = false
"""


def customers_with_item_order(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customer rows, all columns, with at least one order whose details are exactly Coat."""
    customers = load(spark, root, "shop_customers").select(*CUSTOMER_COLUMNS)
    orders = load(spark, root, "shop_orders")
    return rows_with_matching_child(customers, orders, "id", "cust_id",
                                    F.col("order_details") == LISTED_ITEM)


CUSTOMERS_WITH_ITEM_ORDER_SQL = """
SELECT DISTINCT c.* FROM shop_customers c
WHERE EXISTS (SELECT 1 FROM shop_orders o WHERE o.cust_id = c.id AND o.order_details = 'Coat')
"""


def monthly_revenue_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and order rows per product and ``YYYY-MM`` of order date."""
    orders = load(spark, root, "shop_orders")
    return (orders.groupBy("product_id", year_month("order_date").alias("year_month"))
            .agg(F.sum(_revenue()).alias("total_revenue"), F.count(F.lit(1)).alias("order_count")))


MONTHLY_REVENUE_PER_PRODUCT_SQL = """
SELECT product_id, strftime(order_date, '%Y-%m') AS year_month,
       sum(units_sold::BIGINT * cost_in_dollars::BIGINT)::BIGINT AS total_revenue,
       count(*) AS order_count
FROM shop_orders
GROUP BY product_id, year_month
"""


def distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    """The customer table with exact repeated rows removed."""
    return load(spark, root, "shop_customers").select(*CUSTOMER_COLUMNS).distinct()


DISTINCT_CUSTOMERS_SQL = """
SELECT DISTINCT * FROM shop_customers
"""


def customer_order_counts(spark: SparkSession, root: str) -> DataFrame:
    """Orders per customer id (NULL one group, unknown ids kept), most first."""
    orders = load(spark, root, "shop_orders")
    return counts_by(orders, ["cust_id"], "order_count", counted="order_id", most_first=True)


CUSTOMER_ORDER_COUNTS_SQL = """
SELECT cust_id, count(order_id) AS order_count
FROM shop_orders GROUP BY cust_id
ORDER BY order_count DESC, cust_id NULLS LAST
"""


def monthly_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ordering customers per month number of order date, years merged; by month."""
    orders = load(spark, root, "shop_orders")
    out = distinct_per_period(orders, [], "order_date", "month", "cust_id", "customers_num")
    return out.orderBy(ascending("month"))


MONTHLY_DISTINCT_CUSTOMERS_SQL = """
SELECT month(order_date)::INTEGER AS month, count(DISTINCT cust_id) AS customers_num
FROM shop_orders GROUP BY 1 ORDER BY 1
"""

