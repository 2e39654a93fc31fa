"""Input tables: where they live and what they look like."""

from tabulon.sources.tables import SCHEMAS, load, schema_of, table_path

__all__ = ["SCHEMAS", "load", "schema_of", "table_path"]
