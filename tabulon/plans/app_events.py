"""App and web event reports over ``app_events``.

The log holds repeated deliveries of some events and one scripted account
with about a tenth of all rows.  Distinct counts de-duplicate map-side before
the shuffle, and per-user results aggregate partially, so that account never
lands in a single task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.ordering import ascending, descending
from tabulon.operators.counts import counts_by, distinct_per_period, top_share
from tabulon.operators.extremes import first_per_key
from tabulon.sources.tables import load

# Device matched by the device reports.
DEVICE = "macbook pro"

# Relative standard deviation of the approximate distinct counts.  At 2% a 5%
# miss is two and a half standard deviations away, and the sketch stays small
# (about 400 longs per group) so partial aggregation stays cheap.
APPROX_RELATIVE_ERROR = 0.02

HOT_USERS = 10


def _distinct_users(events: DataFrame, part: str, relative_error: float | None = None) -> DataFrame:
    return distinct_per_period(events, ["client_id"], "event_time", part, "user_id", "users_num",
                               relative_error=relative_error)


def monthly_distinct_users_of(events: DataFrame) -> DataFrame:
    """Distinct non-NULL users per client and month number (years merged), unsorted."""
    return _distinct_users(events, "month")


def monthly_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users per client and month number of the event time; by client, then month."""
    out = monthly_distinct_users_of(load(spark, root, "app_events"))
    return out.orderBy(ascending("client_id"), ascending("month"))


MONTHLY_DISTINCT_USERS_SQL = """
SELECT client_id, month(event_time)::INTEGER AS month, count(DISTINCT user_id) AS users_num
FROM app_events GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2
"""


def distinct_users_by_day_of_month(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users per client and day of month, months and years merged; by client, then day."""
    out = _distinct_users(load(spark, root, "app_events"), "day")
    return out.orderBy(ascending("client_id"), ascending("day"))


DISTINCT_USERS_BY_DAY_OF_MONTH_SQL = """
SELECT client_id, day(event_time)::INTEGER AS day, count(DISTINCT user_id) AS users_num
FROM app_events GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2
"""


def distinct_users_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users per client and calendar year; by client, then year."""
    out = _distinct_users(load(spark, root, "app_events"), "year")
    return out.orderBy(ascending("client_id"), ascending("year"))


DISTINCT_USERS_BY_YEAR_SQL = """
SELECT client_id, year(event_time)::INTEGER AS year, count(DISTINCT user_id) AS users_num
FROM app_events GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2
"""


def approx_monthly_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users per client and month number (HyperLogLog++, 2% relative error)."""
    return _distinct_users(load(spark, root, "app_events"), "month", APPROX_RELATIVE_ERROR)


def event_name_counts(spark: SparkSession, root: str) -> DataFrame:
    """Delivered events per exact event name over all devices, most frequent first."""
    return counts_by(load(spark, root, "app_events"), ["event_name"], "event_count",
                     counted="event_name", most_first=True)


EVENT_NAME_COUNTS_SQL = """
SELECT event_name, count(event_name) AS event_count
FROM app_events GROUP BY event_name
ORDER BY event_count DESC, event_name NULLS LAST
"""


def device_event_counts_of(events: DataFrame, ignore_case: bool = True) -> DataFrame:
    """Events per exact event name on the listed device, unsorted.

    With ``ignore_case`` the device text is lower-cased before the exact
    comparison, so ``MacBook Pro`` matches and ``macbook pro `` (padded) does
    not.  Every delivered row counts; the NULL event name group counts 0.
    """
    device = F.lower(F.col("device")) if ignore_case else F.col("device")
    return counts_by(events.where(device == DEVICE), ["event_name"], "event_count",
                     counted="event_name")


def _most_first(counts: DataFrame) -> DataFrame:
    return counts.orderBy(descending("event_count"), ascending("event_name"))


def device_event_counts_ignore_case(spark: SparkSession, root: str) -> DataFrame:
    """Events per name on MacBook Pro devices, device matched ignoring case, most frequent first."""
    return _most_first(device_event_counts_of(load(spark, root, "app_events"), ignore_case=True))


DEVICE_EVENT_COUNTS_IGNORE_CASE_SQL = """
SELECT event_name, count(event_name) AS event_count
FROM app_events WHERE lower(device) = 'macbook pro'
GROUP BY event_name
ORDER BY event_count DESC, event_name NULLS LAST
"""


def device_event_counts_exact(spark: SparkSession, root: str) -> DataFrame:
    """Events per name on devices spelled exactly ``macbook pro``, most frequent first."""
    return _most_first(device_event_counts_of(load(spark, root, "app_events"), ignore_case=False))


DEVICE_EVENT_COUNTS_EXACT_SQL = """
SELECT event_name, count(event_name) AS event_count
FROM app_events WHERE device = 'macbook pro'
GROUP BY event_name
ORDER BY event_count DESC, event_name NULLS LAST
"""


def hot_user_event_share(spark: SparkSession, root: str) -> DataFrame:
    """The ten users with the most event rows and their share of all rows (NULL users in the total)."""
    return top_share(load(spark, root, "app_events"), "user_id", HOT_USERS, "event_count", "share")


HOT_USER_EVENT_SHARE_SQL = """
SELECT user_id, count(*) AS event_count,
       count(*)::DOUBLE / (SELECT count(*) FROM app_events)::DOUBLE AS share
FROM app_events WHERE user_id IS NOT NULL
GROUP BY user_id
ORDER BY event_count DESC, user_id
LIMIT 10
"""


def user_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """The latest event time per user id (NULL one group), most recent first."""
    events = load(spark, root, "app_events")
    out = events.groupBy("user_id").agg(F.max("event_time").alias("last_seen"))
    return out.orderBy(descending("last_seen"), ascending("user_id"))


USER_LAST_SEEN_SQL = """
SELECT user_id, max(event_time) AS last_seen
FROM app_events GROUP BY user_id
ORDER BY last_seen DESC NULLS FIRST, user_id NULLS LAST
"""


def user_last_event(spark: SparkSession, root: str) -> DataFrame:
    """The latest event row per non-NULL user: greatest event time, then greatest event id.

    Repeated deliveries of one event are the same event, so which copy wins
    does not matter.  Sorted by event time, newest first.
    """
    events = load(spark, root, "app_events").where(F.col("user_id").isNotNull())
    columns = ["user_id", "event_id", "event_time", "event_name", "device", "client_id"]
    order = [descending("event_time"), descending("event_id"), ascending("event_name"),
             ascending("device"), ascending("client_id")]
    latest = first_per_key(events, ["user_id"], order, columns)
    return latest.orderBy(descending("event_time"), ascending("user_id"))


USER_LAST_EVENT_SQL = """
SELECT user_id, event_id, event_time, event_name, device, client_id FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC NULLS FIRST,
         event_id DESC NULLS FIRST, event_name NULLS LAST, device NULLS LAST, client_id NULLS LAST) AS rn
  FROM app_events WHERE user_id IS NOT NULL) AS ranked
WHERE rn = 1
ORDER BY event_time DESC, user_id
"""


def weekly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-NULL users per client and week (starting Monday) of event time; by client, then week."""
    events = load(spark, root, "app_events")
    week = F.date_trunc("week", F.col("event_time")).cast("date").alias("week_start")
    out = events.groupBy("client_id", week).agg(F.count_distinct("user_id").alias("users_num"))
    return out.orderBy(ascending("client_id"), ascending("week_start"))


WEEKLY_ACTIVE_USERS_SQL = """
SELECT client_id, date_trunc('week', event_time)::DATE AS week_start, count(DISTINCT user_id) AS users_num
FROM app_events GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2
"""
