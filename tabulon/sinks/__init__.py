"""Stored result tables for jobs that keep a result up to date."""

from tabulon.sinks.versioned import VersionedTable, keep_first_by_key, replace_by_key

__all__ = ["VersionedTable", "keep_first_by_key", "replace_by_key"]
