"""The named reports, each a function ``(spark, root) -> DataFrame``.

``root`` is the folder holding the tables (see :mod:`tabulon.sources`).
Each report module also keeps, beside each report, a DuckDB SQL statement
that states the same result over the same tables; the test suite compares
the two.
"""
