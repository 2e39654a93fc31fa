"""Incremental jobs that keep stored reports current as new rows arrive."""

from tabulon.streaming.jobs import (bike_last_return_stream, device_event_counts_stream,
                                    monthly_distinct_users_stream, read_landing, start_keyed_report)
from tabulon.streaming.salary_snapshot import (current_salary_stream, merge_salary_batch,
                                               merge_salary_batches)

__all__ = [
    "bike_last_return_stream", "current_salary_stream", "device_event_counts_stream", "merge_salary_batch",
    "merge_salary_batches", "monthly_distinct_users_stream", "read_landing", "start_keyed_report",
]
