"""Bike-share reports over ``bike_trips``.

The feed holds open trips (NULL ``end_time``), re-sent exact copies and late
uploads; none of the reports depends on upload order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.functions.calendar import year_month
from tabulon.functions.numeric import exact_mean
from tabulon.functions.ordering import ascending, descending
from tabulon.operators.counts import counts_by
from tabulon.operators.extremes import latest_time_per_key
from tabulon.operators.running import running_totals
from tabulon.sources.tables import load


def bike_last_trip(spark: SparkSession, root: str) -> DataFrame:
    """End time of each bike's latest trip, where a trip not yet returned counts as latest.

    Equal to taking the first trip in ``end_time`` descending order with
    NULLs first, but computed as an aggregate: no sort, and partial
    aggregation per task.  Newest first, NULLs first.
    """
    out = latest_time_per_key(load(spark, root, "bike_trips"), ["bike_number"], "end_time",
                              open_is_latest=True)
    return out.orderBy(descending("end_time"), ascending("bike_number"))


BIKE_LAST_TRIP_SQL = """
SELECT bike_number, end_time FROM (
  SELECT bike_number, end_time,
         row_number() OVER (PARTITION BY bike_number ORDER BY end_time DESC NULLS FIRST) AS rn
  FROM bike_trips) AS ranked
WHERE rn = 1
ORDER BY end_time DESC NULLS FIRST, bike_number NULLS LAST
"""


def last_return_per_bike(trips: DataFrame) -> DataFrame:
    """Greatest non-NULL return time per bike, NULL for bikes with only open trips; unsorted."""
    return latest_time_per_key(trips, ["bike_number"], "end_time", alias="last_used")


def bike_last_return(spark: SparkSession, root: str) -> DataFrame:
    """Last return time of each bike, ignoring open trips; most recent first, NULLs first."""
    out = last_return_per_bike(load(spark, root, "bike_trips"))
    return out.orderBy(descending("last_used"), ascending("bike_number"))


BIKE_LAST_RETURN_SQL = """
SELECT bike_number, max(end_time) AS last_used
FROM bike_trips GROUP BY bike_number
ORDER BY last_used DESC NULLS FIRST, bike_number NULLS LAST
"""


def monthly_distinct_bikes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-NULL bike numbers per ``YYYY-MM`` of trip start, open trips included; by month."""
    trips = load(spark, root, "bike_trips")
    out = (trips.groupBy(year_month("start_time").alias("year_month"))
           .agg(F.count_distinct("bike_number").alias("bike_count")))
    return out.orderBy(ascending("year_month"))


MONTHLY_DISTINCT_BIKES_SQL = """
SELECT strftime(start_time, '%Y-%m') AS year_month, count(DISTINCT bike_number) AS bike_count
FROM bike_trips GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def bike_trip_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trip records per bike, re-sent copies included, most used first."""
    return counts_by(load(spark, root, "bike_trips"), ["bike_number"], "trip_count", most_first=True)


BIKE_TRIP_COUNTS_SQL = """
SELECT bike_number, count(*) AS trip_count
FROM bike_trips GROUP BY bike_number
ORDER BY trip_count DESC, bike_number NULLS LAST
"""



def trip_duration_by_member_type(spark: SparkSession, root: str) -> DataFrame:
    """Finished trips and their exact mean duration per member type as typed; most trips first.

    ``Member`` and ``member`` stay apart, as typed; open trips (no end time)
    are left out because their duration is not final.
    """
    trips = load(spark, root, "bike_trips").where(F.col("end_time").isNotNull())
    mean = exact_mean("duration", trips.schema["duration"].dataType)
    out = trips.groupBy("member_type").agg(F.count(F.lit(1)).alias("trips"),
                                           mean.alias("avg_duration"))
    return out.orderBy(descending("trips"), ascending("member_type"))


TRIP_DURATION_BY_MEMBER_TYPE_SQL = """
SELECT member_type, count(*) AS trips, sum(duration)::DOUBLE / count(duration)::DOUBLE AS avg_duration
FROM bike_trips WHERE end_time IS NOT NULL
GROUP BY member_type
ORDER BY trips DESC, member_type NULLS LAST
"""


def daily_peak_trips(spark: SparkSession, root: str) -> DataFrame:
    """The most trips under way at one moment of each day, and the first moment with that many.

    A trip counts from its start up to, but not including, its end.  Starts
    and ends are added up in order of time; every midnight is a moment of its
    own, so trips from the day before count.
    """
    trips = (load(spark, root, "bike_trips").where("end_time > start_time")
             .select("trip_id", "start_time", "end_time").distinct())
    turns = (trips.select(F.col("start_time").alias("moment"), F.lit(1).alias("trips"))
             .unionByName(trips.select(F.col("end_time").alias("moment"), F.lit(-1).alias("trips"))))
    day = F.expr("INTERVAL 1 DAY")
    midnights = (load(spark, root, "bike_trips").where("end_time > start_time")
                 .agg(F.min("start_time").alias("first"), F.max("end_time").alias("last"))
                 .select(F.explode(F.sequence(F.to_date("first"), F.to_date("last"), day)).alias("day"))
                 .select(F.col("day").cast("timestamp_ntz").alias("moment"), F.lit(0).alias("trips")))
    levels = running_totals(turns.unionByName(midnights), "moment", ["trips"])
    highest_first = F.struct(-F.col("trips_so_far"), F.col("moment"))
    return (levels.groupBy(F.to_date("moment").alias("trip_day"))
            .agg(F.max("trips_so_far").alias("peak_trips"), F.min_by("moment", highest_first).alias("peak_at"))
            .where("peak_trips > 0"))


DAILY_PEAK_TRIPS_SQL = """
WITH trips AS (SELECT DISTINCT trip_id, start_time, end_time FROM bike_trips WHERE end_time > start_time),
     days AS (SELECT unnest(generate_series(min(start_time)::DATE, max(end_time)::DATE, INTERVAL 1 DAY)) AS moment
              FROM trips),
     moments AS (SELECT start_time AS moment FROM trips UNION SELECT moment FROM days),
     levels AS (SELECT moment, count(*) AS level FROM moments
                JOIN trips ON start_time <= moment AND moment < end_time GROUP BY moment)
SELECT moment::DATE AS trip_day, level AS peak_trips, moment AS peak_at FROM levels
QUALIFY row_number() OVER (PARTITION BY moment::DATE ORDER BY level DESC, moment) = 1
"""


def _full_hour(moment: str) -> Column:
    """The first full hour that is not before ``moment``."""
    since = F.make_dt_interval(mins=F.minute(moment), secs=F.extract(F.lit("SECOND"), F.col(moment)))
    hour = F.col(moment) - since
    return F.when(hour < F.col(moment), hour + F.expr("INTERVAL 1 HOUR")).otherwise(hour)


def station_bikes_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Bikes standing at each station at every full hour, hours and stations without any included.

    A bike stands where its last trip ended, from that end until its next
    trip starts.  Each stay adds one bike at its first full hour and takes it
    off at the first one after it, and these changes are added up per station.
    """
    trips = load(spark, root, "bike_trips")
    per_bike = Window.partitionBy("bike_number").orderBy("start_time", "trip_id")
    stays = (trips.withColumn("until", F.lead("start_time").over(per_bike))
             .where("end_station IS NOT NULL AND end_time IS NOT NULL")
             .select(F.col("end_station").alias("station"), F.greatest("start_time", "end_time").alias("since"),
                     "until")
             .where("until IS NULL OR since < until"))
    turns = (stays.select("station", _full_hour("since").alias("at_hour"), F.lit(1).alias("bikes"))
             .unionByName(stays.where("until IS NOT NULL")
                          .select("station", _full_hour("until").alias("at_hour"), F.lit(-1).alias("bikes"))))
    span = trips.agg(F.min("start_time").alias("first"), F.max("start_time").alias("last"))
    first, last = span.select(_full_hour("first")).scalar(), span.select("last").scalar()
    stations = (trips.select(F.explode(F.array("start_station", "end_station")).alias("station"))
                .where("station IS NOT NULL").distinct())
    # The stretch between the first and last full hour may hold none.
    every_hour = F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR")))
    hours = stations.where(first <= last).select("station", every_hour.alias("at_hour"), F.lit(0).alias("bikes"))
    in_order = Window.partitionBy("station").orderBy("at_hour")
    return (turns.unionByName(hours).groupBy("station", "at_hour").agg(F.sum("bikes").alias("change"))
            .select("station", "at_hour", F.sum("change").over(in_order).alias("bikes"))
            .where(F.col("at_hour") <= last))


STATION_BIKES_BY_HOUR_SQL = """
WITH bounds AS (SELECT min(start_time) AS first, max(start_time) AS last FROM bike_trips),
     hours AS (SELECT unnest(generate_series(date_trunc('hour', first), last, INTERVAL 1 HOUR)) AS at_hour FROM bounds),
     stations AS (SELECT start_station AS station FROM bike_trips UNION SELECT end_station FROM bike_trips),
     stays AS (SELECT bike_number, end_station AS station, end_time, start_time,
                      lead(start_time) OVER (PARTITION BY bike_number ORDER BY start_time, trip_id) AS next
               FROM (SELECT DISTINCT bike_number, trip_id, start_time, end_time, end_station FROM bike_trips)),
     standing AS (SELECT station, at_hour, count(*) AS bikes FROM hours JOIN stays
                  ON start_time <= at_hour AND end_time <= at_hour AND (next IS NULL OR next > at_hour) GROUP BY ALL)
SELECT s.station, h.at_hour, coalesce(bikes, 0) AS bikes
FROM stations s CROSS JOIN hours h LEFT JOIN standing USING (station, at_hour)
WHERE s.station IS NOT NULL AND h.at_hour >= (SELECT first FROM bounds)
"""
