"""Batch jobs. Each reads from and writes to the given locations, and is safe to rerun."""

from pointcount.jobs.cleaning import (
    build_clean_table,
    save_cleaning_summary,
    sheet_files_to_clean_table,
    workbooks_to_clean_table,
)
from pointcount.jobs.consolidation import (
    consolidate_all_seasons,
    save_redelivery_changes,
)
from pointcount.jobs.dashboard import explore_selection, refresh_dashboard
from pointcount.jobs.exports import (
    export_saved_selections,
    export_selection,
    export_table,
)
from pointcount.jobs.merging import (
    build_yearly_summary,
    copy_table,
    merge_later_seasons,
    merge_seasons,
    refresh_yearly_summary,
)
from pointcount.jobs.report import sheets_to_report
from pointcount.jobs.results import (
    build_chart_tables,
    build_diversity_rollup,
    build_species_checklist,
    run_analyses,
)

__all__ = [
    "build_chart_tables",
    "build_clean_table",
    "build_diversity_rollup",
    "build_species_checklist",
    "build_yearly_summary",
    "consolidate_all_seasons",
    "copy_table",
    "explore_selection",
    "export_saved_selections",
    "export_selection",
    "export_table",
    "merge_later_seasons",
    "merge_seasons",
    "refresh_dashboard",
    "refresh_yearly_summary",
    "run_analyses",
    "save_cleaning_summary",
    "save_redelivery_changes",
    "sheet_files_to_clean_table",
    "sheets_to_report",
    "workbooks_to_clean_table",
]
