"""The state of the report tables before a run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tabulon.sources.tables import SCHEMAS, load

# Logarithm of the slots of a distinct count's sketch.  With 2^13 slots (8 KB a column) the standard
# deviation is 1.2%, so an error of 5% is four of them.
SKETCH_SLOTS_LOG2 = 13


def profile_columns(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``, called ``name``, from a single scan.

    Columns: ``table_name``, ``column_name``, ``row_count``, ``null_count``,
    ``blank_count`` (text that is empty or only spaces), ``approx_distinct``
    (non-NULL values, estimated).  A table without rows gives zeros.
    """
    def profile(field: StructField) -> Column:
        column = F.col(f"`{field.name}`")
        # Hashed, for the sketch takes few types and skips empty text.
        sketch = F.hll_sketch_agg(F.when(column.isNotNull(), F.xxhash64(column)), F.lit(SKETCH_SLOTS_LOG2))
        blank = F.count_if(F.trim(column) == "") if isinstance(field.dataType, StringType) else F.lit(0)
        return F.struct(F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"),
                        F.count(F.lit(1)).alias("row_count"), F.count_if(column.isNull()).alias("null_count"),
                        blank.cast("long").alias("blank_count"),
                        F.hll_sketch_estimate(sketch).alias("approx_distinct"))

    return table.agg(F.array(*map(profile, table.schema.fields)).alias("columns")).select(F.inline("columns"))


def table_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows, missing and blank values and estimated distinct values of every column of every report table."""
    return reduce(DataFrame.unionByName, [profile_columns(load(spark, root, name), name) for name in SCHEMAS])
