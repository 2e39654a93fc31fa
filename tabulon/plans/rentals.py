"""Rental-listing reports over ``rental_listings``.

City and property type are compared exactly: ``Apartment`` and
``apartment`` are different types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.ordering import ascending, descending
from tabulon.operators.averages import group_means, group_means_window
from tabulon.operators.extremes import top_k
from tabulon.sources.tables import load

ROOM_MEANS = {"avg_bathrooms": "bathrooms", "avg_bedrooms": "bedrooms"}
GROUP = ["city", "property_type"]

# Property type of the top-priced listing report, compared exactly.
TOP_LISTING_TYPE = "Apartment"


def _by_group(df: DataFrame) -> DataFrame:
    return df.orderBy(*[ascending(k) for k in GROUP])


def listing_room_averages(spark: SparkSession, root: str) -> DataFrame:
    """Mean bathrooms and bedrooms per city and property type; by city, then type, NULLs last."""
    return _by_group(group_means(load(spark, root, "rental_listings"), GROUP, ROOM_MEANS))


LISTING_ROOM_AVERAGES_SQL = """
SELECT city, property_type,
       sum(bathrooms)::DOUBLE / count(bathrooms)::DOUBLE AS avg_bathrooms,
       sum(bedrooms)::DOUBLE / count(bedrooms)::DOUBLE AS avg_bedrooms
FROM rental_listings GROUP BY city, property_type
ORDER BY city NULLS LAST, property_type NULLS LAST
"""


def listing_room_averages_window(spark: SparkSession, root: str) -> DataFrame:
    """The same means as :func:`listing_room_averages`, as distinct rows of per-listing window means."""
    return _by_group(group_means_window(load(spark, root, "rental_listings"), GROUP, ROOM_MEANS))


LISTING_ROOM_AVERAGES_WINDOW_SQL = LISTING_ROOM_AVERAGES_SQL


def top_listing_in_type(spark: SparkSession, root: str) -> DataFrame:
    """City and name of the highest-priced Apartment; a listing without a price sorts first."""
    listings = load(spark, root, "rental_listings").where(F.col("property_type") == TOP_LISTING_TYPE)
    return top_k(listings, [descending("price"), ascending("id")], 1, ["city", "name"])


TOP_LISTING_IN_TYPE_SQL = """
SELECT city, name FROM rental_listings WHERE property_type = 'Apartment'
ORDER BY price DESC NULLS FIRST, id LIMIT 1
"""
