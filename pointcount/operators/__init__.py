"""Generic DataFrame-to-DataFrame operators with no domain-specific logic."""

from pointcount.operators.aggregates import (
    audit_ranges,
    count_by,
    crosstab,
    distinct_by,
    distinct_values,
    flag_counts,
    flag_rates,
    histogram,
    numeric_summary,
    row_count,
    tally,
)
from pointcount.operators.duplicates import (
    count_duplicates,
    drop_exact_duplicates,
    select_from_distinct,
)
from pointcount.operators.filters import drop_null_keys, filter_in
from pointcount.operators.joins import (
    align_categories,
    enrich,
    join_lookup,
    salted_join,
)
from pointcount.operators.ranking import (
    most_frequent,
    number_rows,
    order_by_category,
    top_k,
    top_n_per_group,
)
from pointcount.operators.reconcile import (
    add_missing_columns,
    conform,
    merge_aliases,
    tag_source,
    union_sheets,
)
from pointcount.operators.tidy import cast_flags, fill_category, strip_text

__all__ = [
    "add_missing_columns",
    "align_categories",
    "audit_ranges",
    "cast_flags",
    "conform",
    "count_by",
    "count_duplicates",
    "crosstab",
    "distinct_by",
    "distinct_values",
    "drop_exact_duplicates",
    "drop_null_keys",
    "enrich",
    "fill_category",
    "filter_in",
    "flag_counts",
    "flag_rates",
    "histogram",
    "join_lookup",
    "merge_aliases",
    "most_frequent",
    "number_rows",
    "numeric_summary",
    "order_by_category",
    "row_count",
    "select_from_distinct",
    "salted_join",
    "strip_text",
    "tag_source",
    "tally",
    "top_k",
    "top_n_per_group",
    "union_sheets",
]
