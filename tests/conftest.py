"""Shared fixtures: one local Spark session, the test-data folder, DuckDB views, small tables."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

from tabulon.sources.tables import SCHEMAS, schema_of, table_path


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.fail("set TEST_DATA_DIR to the folder holding the sf0.001, sf0.01 and sf0.1 tables")
    return folder.rstrip("/")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tabulon-tests-"))
    yield session


_DUCK = {}


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``root`` registered as a view."""
    if root not in _DUCK:
        con = duckdb.connect()
        for name in SCHEMAS:
            path = table_path(root, name)
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/**/*.parquet')"
                            if os.path.isdir(path) else
                            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        _DUCK[root] = con
    return _DUCK[root]


def canonical(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else repr(value)
    return repr(value)


def as_bag(rows) -> Counter:
    return Counter(tuple(canonical(v) for v in row) for row in rows)


def write_tables(spark: SparkSession, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write small in-test tables as Parquet under ``folder``; returns it as a root."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, schema_of(name)).coalesce(1).write.parquet(table_path(folder, name))
    return folder
