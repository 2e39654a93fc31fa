"""Shipment reports over ``shipments``: distinct (shipment, sub-part) pairs per month.

A shipment is the pair ``(shipment_id, sub_id)``, compared as a tuple: a
NULL ``sub_id`` is a value of its own, and ids are never joined into text
(``(1, 11)`` and ``(11, 1)`` stay apart).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.calendar import parse_date_text
from tabulon.functions.ordering import ascending
from tabulon.operators.counts import count_matching, distinct_keys_per_year_month
from tabulon.sources.tables import load

SHIPMENT_KEY = ["shipment_id", "sub_id"]

# Layout of the hand-typed manifest date, as a Spark datetime pattern.
MANIFEST_DATE_PATTERN = "dd/MM/yyyy"

# Relative standard deviation of the approximate distinct counts.  At 2% a 5%
# miss is two and a half standard deviations away, and the sketch stays small
# (about 400 longs per group) so partial aggregation stays cheap.
APPROX_RELATIVE_ERROR = 0.02


def monthly_distinct_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Distinct shipment pairs per ``YYYY-MM`` of shipment date; NULL dates one group; by month."""
    out = distinct_keys_per_year_month(load(spark, root, "shipments"), SHIPMENT_KEY,
                                       "shipment_date", "shipment_count")
    return out.orderBy(ascending("year_month"))


MONTHLY_DISTINCT_SHIPMENTS_SQL = """
SELECT strftime(shipment_date, '%Y-%m') AS year_month,
       count(DISTINCT (shipment_id, sub_id)) AS shipment_count
FROM shipments GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def monthly_distinct_shipments_text_dates(spark: SparkSession, root: str,
                                          unparsed: Observation | None = None) -> DataFrame:
    """Distinct shipment pairs per month of the hand-typed ``dd/MM/yyyy`` manifest date.

    Text that does not name a real date in that layout (empty, ``n/a``,
    ``31/02/2022``, ISO text) falls in the NULL group.  The same scan counts
    those rows as the metric ``unparsed_rows``, which query listeners see; pass
    an observation as ``unparsed`` to read it from there.
    :func:`manifest_date_parse_failures` returns that count by itself.
    """
    parsed = parse_date_text("manifest_date", MANIFEST_DATE_PATTERN)
    shipments = (load(spark, root, "shipments").select(*SHIPMENT_KEY, "manifest_date")
                 .observe(unparsed or "unparsed manifest dates", F.count_if(parsed.isNull()).alias("unparsed_rows")))
    out = distinct_keys_per_year_month(shipments, SHIPMENT_KEY,
                                       "manifest_date", "shipment_count",
                                       text_pattern=MANIFEST_DATE_PATTERN)
    return out.orderBy(ascending("year_month"))


MONTHLY_DISTINCT_SHIPMENTS_TEXT_DATES_SQL = """
SELECT strftime(try_strptime(manifest_date, '%d/%m/%Y'), '%Y-%m') AS year_month,
       count(DISTINCT (shipment_id, sub_id)) AS shipment_count
FROM shipments GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def manifest_date_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """One row: shipment rows whose manifest date text does not parse, NULL text included."""
    parsed = parse_date_text("manifest_date", MANIFEST_DATE_PATTERN)
    return count_matching(load(spark, root, "shipments"), parsed.isNull(), "unparsed_rows")


MANIFEST_DATE_PARSE_FAILURES_SQL = """
SELECT count(*) AS unparsed_rows FROM shipments
WHERE try_strptime(manifest_date, '%d/%m/%Y') IS NULL
"""


def approx_monthly_distinct_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct shipment pairs per ``YYYY-MM`` of shipment date (HyperLogLog++, 2%)."""
    return distinct_keys_per_year_month(load(spark, root, "shipments"), SHIPMENT_KEY,
                                        "shipment_date", "shipment_count",
                                        relative_error=APPROX_RELATIVE_ERROR)

