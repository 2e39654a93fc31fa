"""The reporting tables.

A *root* is a folder holding one Parquet dataset per table,
``<root>/<name>.parquet``.  Reads are lazy: each report names only the
columns it uses, so Catalyst prunes the scan to those columns and pushes the
report's filters into the Parquet reader.

The schemas below describe the tables as exported.  Batch reports take the
schema from the files; streaming jobs need it up front and use these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "departments": "department_id bigint, department string, location string",
    "staff": ("worker_id bigint, first_name string, last_name string, salary bigint, "
              "joining_date date, department string, location string, job_title string"),
    "staff_titles": "worker_ref_id bigint, worker_title string, affected_from timestamp_ntz",
    "salary_history": ("id bigint, first_name string, last_name string, department_id bigint, "
                       "salary bigint"),
    "salary_changes": ("change_id bigint, employee_id bigint, department_id bigint, salary bigint, "
                       "effective_date date"),
    "bike_trips": ("trip_id bigint, bike_number string, start_time timestamp_ntz, "
                   "end_time timestamp_ntz, duration int, start_station string, end_station string, "
                   "member_type string, uploaded_at timestamp_ntz"),
    "shop_customers": ("id bigint, first_name string, last_name string, city string, address string, "
                       "phone_number string, signup_year int, notice_preference string, "
                       "provided_email boolean"),
    "shop_orders": ("order_id bigint, cust_id bigint, product_id bigint, order_date date, "
                    "order_details string, units_sold int, cost_in_dollars int, total_order_cost bigint"),
    "app_events": ("event_id bigint, client_id string, user_id bigint, event_name string, device string, "
                   "location string, event_time timestamp_ntz, received_at timestamp_ntz, props string"),
    "song_chart": ("id bigint, position int, trackname string, artist string, streams bigint, url string, "
                   "chart_date date, region string"),
    "shipments": "shipment_id bigint, sub_id int, weight int, shipment_date date, manifest_date string",
    "rental_listings": ("id bigint, name string, city string, property_type string, room_type string, "
                        "accommodates int, bathrooms int, bedrooms int, price double, host_since date, "
                        "review_scores_rating double"),
    "hotel_reviews": ("review_id bigint, hotel_name string, hotel_address string, review_date date, "
                      "reviewer_nationality string, reviewer_score double, positive_review string, "
                      "negative_review string, total_number_of_reviews_reviewer_has_given int"),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def schema_of(name: str) -> StructType:
    """The exported schema of table ``name``."""
    return StructType.fromDDL(SCHEMAS[name])


def load(spark: SparkSession, root: str | None, name: str) -> DataFrame:
    """Lazily read table ``name``.

    With a ``root`` folder the table is read from ``<root>/<name>.parquet``;
    with ``root=None`` it is looked up in the session catalog instead.
    """
    if root is None:
        return spark.table(name)
    return spark.read.parquet(table_path(root, name))
