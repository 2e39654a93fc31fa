"""Song-chart reports over ``song_chart``.

Artist and track names are compared exactly: ``Lumen Drift`` and
``  lumen drift`` are different artists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.functions.calendar import year_month
from tabulon.operators.counts import count_matching, counts_by
from tabulon.sources.tables import load

# Artist whose charted tracks are counted, compared exactly.
COUNTED_ARTIST = "Lumen Drift"


def top_position_counts(spark: SparkSession, root: str) -> DataFrame:
    """Times each track stood at chart position 1, most frequent first."""
    chart = load(spark, root, "song_chart").where(F.col("position") == 1)
    return counts_by(chart, ["trackname"], "top_position_count", counted="id", most_first=True)


TOP_POSITION_COUNTS_SQL = """
SELECT trackname, count(id) AS top_position_count
FROM song_chart WHERE position = 1 GROUP BY trackname
ORDER BY top_position_count DESC, trackname NULLS LAST
"""


def artist_appearances_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Chart rows per exact artist text, most frequent first."""
    return counts_by(load(spark, root, "song_chart"), ["artist"], "appearance_count",
                     counted="id", most_first=True)


ARTIST_APPEARANCES_BY_ID_SQL = """
SELECT artist, count(id) AS appearance_count
FROM song_chart GROUP BY artist
ORDER BY appearance_count DESC, artist NULLS LAST
"""


def artist_appearances_by_track(spark: SparkSession, root: str) -> DataFrame:
    """Chart rows with a track name per exact artist text, most frequent first."""
    return counts_by(load(spark, root, "song_chart"), ["artist"], "number_of_times",
                     counted="trackname", most_first=True)


ARTIST_APPEARANCES_BY_TRACK_SQL = """
SELECT artist, count(trackname) AS number_of_times
FROM song_chart GROUP BY artist
ORDER BY number_of_times DESC, artist NULLS LAST
"""


def artist_track_count(spark: SparkSession, root: str) -> DataFrame:
    """One row: chart rows with a track name for the artist Lumen Drift; 0 if none."""
    return count_matching(load(spark, root, "song_chart"), F.col("artist") == COUNTED_ARTIST,
                          "track_count", counted="trackname")


ARTIST_TRACK_COUNT_SQL = """
SELECT count(trackname) AS track_count FROM song_chart WHERE artist = 'Lumen Drift'
"""


def track_streams_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Total streams and chart rows per exact track name and ``YYYY-MM`` of chart date."""
    chart = load(spark, root, "song_chart")
    return (chart.groupBy("trackname", year_month("chart_date").alias("year_month"))
            .agg(F.sum("streams").alias("total_streams"), F.count(F.lit(1)).alias("chart_rows")))


TRACK_STREAMS_BY_MONTH_SQL = """
SELECT trackname, strftime(chart_date, '%Y-%m') AS year_month,
       sum(streams)::BIGINT AS total_streams, count(*) AS chart_rows
FROM song_chart GROUP BY 1, 2
"""


def longest_chart_runs(spark: SparkSession, root: str) -> DataFrame:
    """Each track's longest run of consecutive days in the chart of each region, with its best position.

    Rows of one day count as one day; of equally long runs the earliest is returned.
    """
    days = (load(spark, root, "song_chart").groupBy("region", "url", "chart_date")
            .agg(F.min("position").alias("position")))
    in_order = Window.partitionBy("region", "url").orderBy("chart_date")
    # Days that follow each other are all as far from their place in the list.
    runs = (days.withColumn("run", F.date_sub("chart_date", F.row_number().over(in_order)))
            .groupBy("region", "url", "run")
            .agg(F.count(F.lit(1)).cast("int").alias("run_days"), F.min("chart_date").alias("run_start"),
                 F.min("position").alias("best_position")))
    longest_first = F.struct(-F.col("run_days"), F.col("run_start"))
    return (runs.groupBy("region", "url")
            .agg(F.min_by(F.struct("run_days", "run_start", "best_position"), longest_first).alias("longest"))
            .select("region", "url", "longest.*"))


LONGEST_CHART_RUNS_SQL = """
WITH days AS (SELECT region, url, chart_date, min(position) AS position FROM song_chart GROUP BY ALL),
     runs AS (SELECT *, chart_date - row_number() OVER (PARTITION BY region, url ORDER BY chart_date)::INTEGER AS run
              FROM days)
SELECT region, url, count(*)::INTEGER AS run_days, min(chart_date) AS run_start, min(position) AS best_position
FROM runs GROUP BY region, url, run
QUALIFY row_number() OVER (PARTITION BY region, url ORDER BY count(*) DESC, min(chart_date)) = 1
"""


def daily_chart_moves(spark: SparkSession, root: str) -> DataFrame:
    """Each region's daily chart: every track's move since the day before, its peak so far and its days in the chart."""
    days = (load(spark, root, "song_chart").groupBy("region", "chart_date", "url")
            .agg(F.min("position").alias("position")))
    # A track has at most one row per day here, however many chart rows it had.
    in_order = Window.partitionBy("region", "url").orderBy("chart_date")
    day_before = F.lag("chart_date").over(in_order) == F.date_sub("chart_date", 1)
    return (days.withColumn("previous_position", F.when(day_before, F.lag("position").over(in_order)))
            .withColumn("peak_position", F.min("position").over(in_order))
            .withColumn("days_in_chart", F.count(F.lit(1)).over(in_order))
            .withColumn("move", F.when(F.col("days_in_chart") == 1, "new")
                        .when(F.col("previous_position").isNull(), "re-entry")
                        .when(F.col("position") < F.col("previous_position"), "up")
                        .when(F.col("position") > F.col("previous_position"), "down").otherwise("same")))


DAILY_CHART_MOVES_SQL = """
WITH days AS (SELECT region, chart_date, url, min(position) AS position FROM song_chart GROUP BY ALL)
SELECT d.region, d.chart_date, d.url, d.position, p.position AS previous_position,
       min(d.position) OVER so_far AS peak_position, count(*) OVER so_far AS days_in_chart,
       CASE WHEN count(*) OVER so_far = 1 THEN 'new' WHEN p.position IS NULL THEN 're-entry'
            WHEN d.position < p.position THEN 'up' WHEN d.position > p.position THEN 'down' ELSE 'same' END AS move
FROM days d LEFT JOIN days p ON (p.region, p.url, p.chart_date + 1) = (d.region, d.url, d.chart_date)
WINDOW so_far AS (PARTITION BY d.region, d.url ORDER BY d.chart_date)
"""
