"""Table-agnostic DataFrame -> DataFrame building blocks.

Operators build a logical plan and never change session settings.  All are
lazy but those that measure a side of a join before broadcasting it.  Column names are parameters, so the same
operator serves any table with the right shape.
"""

from tabulon.operators.averages import (group_means, group_means_window, joined_group_mean,
                                        row_vs_group_mean)
from tabulon.operators.counts import (count_matching, counts_by, distinct_keys_per_year_month,
                                      distinct_per_period, top_share)
from tabulon.operators.extremes import (first_per_key, gap_between_group_maxima,
                                        latest_time_per_key, rows_at_maximum, top_k, top_value_labels)
from tabulon.operators.listings import pair_with_children, rows_with_matching_child

__all__ = [
    "count_matching", "counts_by", "distinct_keys_per_year_month", "distinct_per_period",
    "first_per_key", "gap_between_group_maxima", "group_means", "group_means_window",
    "joined_group_mean", "latest_time_per_key", "pair_with_children", "row_vs_group_mean",
    "rows_at_maximum", "rows_with_matching_child", "top_k", "top_share", "top_value_labels",
]
