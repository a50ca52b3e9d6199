"""Generic relational building blocks on DataFrames."""

from pedalcube.operators.ids import assign_row_ids
from pedalcube.operators.pairs import all_pairs
from pedalcube.operators.relational import (
    canonicalize,
    count_by,
    delete_where,
    drop_sentinel_rows,
    duplicate_keys,
    filter_in_list,
    filter_range,
    scalar_row,
)
from pedalcube.operators.sizing import materialize
from pedalcube.operators.topk import top_n_per_group

__all__ = [
    "all_pairs",
    "assign_row_ids",
    "canonicalize",
    "count_by",
    "delete_where",
    "drop_sentinel_rows",
    "duplicate_keys",
    "filter_in_list",
    "filter_range",
    "materialize",
    "scalar_row",
    "top_n_per_group",
]
