"""What users do in the app: a tidy event log, visits, and the way from a page view to the checkout."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.calendar import year_month
from tabulon.operators.sequences import sessions, with_next
from tabulon.operators.sizing import broadcast_if_small
from tabulon.session import work_dir
from tabulon.sources.tables import load

SESSION_GAP_MINUTES = 30
FUNNEL_DAYS = 7
# Ids of events delivered again that go to every executor, at most; they take about 100 MB there.
BROADCAST_IDS = 4_000_000

# Deliveries of one event are compared by these columns, the earliest first.
_DELIVERY_ORDER = ["received_at", "client_id", "user_id", "event_name", "device", "location", "event_time", "props"]


def store_event_log(deliveries: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write one tidy row per event to two tables under ``folder``; returns them: the log and the quarantine.

    Of an event's deliveries the one received first counts, then the first by
    the other columns, NULL last; ``deliveries`` holds their number.  Events
    without a user or a name go to ``quarantined=true``, the others to
    ``quarantined=false``.  One job writes both, so no event is in both tables
    or in neither.  ``folder`` must be new; a rerun writes a folder of its own.

    Most events are delivered once.  So only the ids of all deliveries are
    shuffled, and whole rows only for events delivered again.
    """
    repeated = (deliveries.where("event_id IS NOT NULL").groupBy("event_id").agg(F.count(F.lit(1)).alias("deliveries"))
                .where("deliveries > 1").select("event_id", F.lit(True).alias("again")))
    marked = (deliveries.join(broadcast_if_small(repeated, BROADCAST_IDS), "event_id", "left")
              .withColumn("again", F.col("again").isNotNull() | F.col("event_id").isNull()))
    ordered = F.struct(*[part for name in _DELIVERY_ORDER
                         for part in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))])
    first = (marked.where("again").groupBy("event_id")
             .agg(F.min(ordered).alias("kept"), F.count(F.lit(1)).alias("deliveries"))
             .select("event_id", *[f"kept.{name}" for name in _DELIVERY_ORDER], "deliveries")
             .unionByName(marked.where("NOT again")
                          .select("event_id", *_DELIVERY_ORDER, F.lit(1).cast("long").alias("deliveries"))))
    no_name = F.coalesce(F.trim("event_name"), F.lit("")) == ""
    events = first.select(
        "event_id", "user_id", F.lower(F.trim("client_id")).alias("client"),
        F.lower(F.trim("event_name")).alias("event_name"), F.lower(F.trim("device")).alias("device"),
        "event_time", "received_at", "deliveries",
        (F.col("user_id").isNull() | no_name).alias("quarantined"))
    events.write.partitionBy("quarantined").parquet(folder)
    stored = deliveries.sparkSession.read.schema(events.schema).parquet(folder)
    return (stored.where("NOT quarantined").drop("quarantined"), stored.where("quarantined").drop("quarantined"))


def clean_event_log(spark: SparkSession, root: str) -> DataFrame:
    """The tidy log of all app events; events without a user or a name are stored apart, in the same run's folder."""
    log, _ = store_event_log(load(spark, root, "app_events"), f"{work_dir(spark)}/event-log/{uuid.uuid4().hex}")
    return log


CLEAN_EVENT_LOG_SQL = """
SELECT event_id, user_id, lower(trim(client_id)) AS client, lower(trim(event_name)) AS event_name,
       lower(trim(device)) AS device, event_time, received_at, deliveries
FROM (SELECT *, count(*) OVER (PARTITION BY event_id) AS deliveries,
             row_number() OVER (PARTITION BY event_id ORDER BY received_at NULLS LAST, client_id NULLS LAST,
                                user_id NULLS LAST, event_name NULLS LAST, device NULLS LAST, location NULLS LAST,
                                event_time NULLS LAST, props NULLS LAST) AS place
      FROM app_events)
WHERE place = 1 AND user_id IS NOT NULL AND trim(event_name) <> ''
"""


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Every user's visits: runs of events with pauses of at most 30 minutes, repeated deliveries counted once."""
    events = (load(spark, root, "app_events").where(F.col("user_id").isNotNull())
              .select("user_id", "event_id", "event_time"))
    return sessions(events, "user_id", "event_time", SESSION_GAP_MINUTES)


USER_SESSIONS_SQL = """
WITH events AS (SELECT DISTINCT user_id, event_id, event_time FROM app_events WHERE user_id IS NOT NULL),
opened AS (
  SELECT *, event_time > lag(event_time) OVER visit + INTERVAL 30 MINUTE AS opens
  FROM events WINDOW visit AS (PARTITION BY user_id ORDER BY event_time, event_id)
), numbered AS (
  SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY user_id ORDER BY event_time, event_id
                                                ROWS UNBOUNDED PRECEDING) AS session
  FROM opened
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS event_count
FROM numbered GROUP BY user_id, session
"""


def checkout_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Users per month who view a page, then add to the cart, then check out, all within seven days of the view.

    The first cart after a view, and the first checkout after that cart,
    decide: if they come too late, so do all others.  Repeated deliveries
    change neither, so they stay in.
    """
    step = F.lower(F.trim("event_name"))
    steps = (load(spark, root, "app_events")
             .where(F.col("user_id").isNotNull() & step.isin("view_page", "add_to_cart", "checkout"))
             .select("user_id", step.alias("step"), "event_time", F.to_date("event_time").alias("day")))
    bought = with_next(steps.withColumn("paid", F.when(F.col("step") == "checkout", F.col("event_time"))),
                       ["user_id"], "day", "event_time", "paid", "next_paid")
    cart = F.struct(F.col("event_time").alias("time"), F.col("next_paid").alias("paid"))
    views = (with_next(bought.withColumn("cart", F.when(F.col("step") == "add_to_cart", cart)),
                       ["user_id"], "day", "event_time", "cart", "next_cart")
             .where("step = 'view_page'"))
    latest = F.col("event_time") + F.make_dt_interval(days=F.lit(FUNNEL_DAYS))
    users = (views.groupBy(year_month("event_time").alias("year_month"), "user_id")
             .agg(F.max(F.col("next_cart.time") <= latest).alias("carted"),
                  F.max(F.col("next_cart.paid") <= latest).alias("paid")))
    return users.groupBy("year_month").agg(F.count(F.lit(1)).alias("viewers"),
                                           F.count_if("carted").alias("cart_users"), F.count_if("paid").alias("buyers"))


CHECKOUT_FUNNEL_SQL = """
WITH steps AS (SELECT DISTINCT user_id, lower(trim(event_name)) AS step, event_time
               FROM app_events WHERE user_id IS NOT NULL),
     views AS (SELECT * FROM steps WHERE step = 'view_page'),
     carts AS (SELECT DISTINCT v.user_id, v.event_time AS viewed, c.event_time AS carted
               FROM views v JOIN steps c ON c.user_id = v.user_id AND c.step = 'add_to_cart'
                AND c.event_time BETWEEN v.event_time AND v.event_time + INTERVAL 168 HOUR),
     sales AS (SELECT DISTINCT c.user_id, c.viewed FROM carts c JOIN steps s ON s.user_id = c.user_id AND s.step = 'checkout'
                AND s.event_time BETWEEN c.carted AND c.viewed + INTERVAL 168 HOUR)
SELECT strftime(v.event_time, '%Y-%m') AS year_month, count(DISTINCT v.user_id) AS viewers,
       count(DISTINCT c.user_id) AS cart_users, count(DISTINCT s.user_id) AS buyers
FROM views v LEFT JOIN carts c ON (c.user_id, c.viewed) = (v.user_id, v.event_time)
     LEFT JOIN sales s ON (s.user_id, s.viewed) = (v.user_id, v.event_time)
GROUP BY 1
"""


def ab_test_results(spark: SparkSession, root: str) -> DataFrame:
    """Users per variant of the A/B test, by the first one they saw, and how many checked out from then on.

    ``rate_low`` and ``rate_high`` bound the conversion rate at 95% (Wilson).
    The variant is the text in the member ``ab`` of an event's JSON properties.
    """
    shown = F.try_variant_get(F.try_parse_json("props"), "$.ab", "variant")
    variant = F.when(F.schema_of_variant(shown) == "STRING", F.try_variant_get(shown, "$", "string"))
    checkout = F.lower(F.trim("event_name")) == "checkout"
    users = (load(spark, root, "app_events").where(F.col("user_id").isNotNull())
             .select("user_id", "event_id", "event_time", variant.alias("variant"), checkout.alias("checkout"))
             .groupBy("user_id")
             .agg(F.min(F.when(F.col("variant").isNotNull(), F.struct("event_time", "event_id", "variant")))
                  .alias("first"),
                  F.max(F.when(F.col("checkout"), F.col("event_time"))).alias("last_checkout"))
             .where("first IS NOT NULL"))
    counts = (users.groupBy("first.variant")
              .agg(F.count(F.lit(1)).alias("users"),
                   F.count_if(F.col("last_checkout") >= F.col("first.event_time")).alias("converted")))
    rate, n, z = F.col("conversion_rate"), F.col("users"), 1.96
    middle = rate + z * z / (2 * n)
    reach = z * F.sqrt(rate * (1 - rate) / n + z * z / (4 * n * n))
    return (counts.withColumn("conversion_rate", F.col("converted") / n)
            .withColumn("rate_low", F.round((middle - reach) / (1 + z * z / n), 6))
            .withColumn("rate_high", F.round((middle + reach) / (1 + z * z / n), 6)))


AB_TEST_RESULTS_SQL = """
WITH events AS (
  SELECT *, CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT' AND json_type(props, '$.ab') = 'VARCHAR'
                 THEN props ->> '$.ab' END AS variant
  FROM app_events WHERE user_id IS NOT NULL
), first AS (
  SELECT user_id, variant, event_time FROM events WHERE variant IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time, event_id, variant) = 1
), counts AS (
  SELECT variant, count(*) AS users,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM events e WHERE e.user_id = first.user_id
                          AND e.event_time >= first.event_time
                          AND lower(trim(e.event_name)) = 'checkout')) AS converted
  FROM first GROUP BY variant
), rates AS (SELECT *, converted / users AS p, 1.96::DOUBLE AS z FROM counts)
SELECT variant, users, converted, p AS conversion_rate,
       round((p + z*z / (2*users) - reach) / (1 + z*z / users), 6) AS rate_low,
       round((p + z*z / (2*users) + reach) / (1 + z*z / users), 6) AS rate_high
FROM (SELECT *, z * sqrt(p * (1-p) / users + z*z / (4*users*users)) AS reach FROM rates)
"""
