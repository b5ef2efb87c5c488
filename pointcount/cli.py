"""Clean and analyse bird point-count records on Spark."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from pointcount import jobs
from pointcount.catalog import all_queries
from pointcount.plans import analyses
from pointcount.plans.dashboard import HUMIDITY_BIN_WIDTH, TEMPERATURE_BIN_WIDTH
from pointcount.runtime.session import build_session
from pointcount.sources.csv_files import WHOLE_TABLE_COMPRESSION
from pointcount.sources.tables import RESULT_FORMATS, read_observations, write_table
from pointcount.streaming.follow import STREAM_JOBS, follow_folder

MAX_DISPLAY_ROWS = 50


class _HabitatPathsAction(argparse.Action):
    """Parse ``HABITAT=PATH`` arguments into a mapping."""

    def __call__(self, parser, namespace, values, option_string=None):
        if not all("=" in pair for pair in values):
            parser.error(f"{option_string} takes HABITAT=PATH pairs")
        setattr(namespace, self.dest, dict(pair.split("=", 1) for pair in values))


def _export_selection(
    spark: SparkSession, table: str, output: str, **selection
) -> None:
    """Write one selection of a clean table as CSV."""
    selection["units"] = selection.pop("unit_codes")
    jobs.export_selection(read_observations(spark, table), output, **selection)


def _explore_selection(spark: SparkSession, **options) -> DataFrame:
    """Write the KPIs and all dashboard panels for one selection of a clean table."""
    options["units"] = options.pop("unit_codes")
    return jobs.explore_selection(spark, **options)


def _write_summary(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Write the habitat-by-year summary of a clean table."""
    return jobs.build_yearly_summary(read_observations(spark, table), output)


def _run_sql(
    spark: SparkSession, table: str, statement: str, save_to: str | None
) -> DataFrame:
    """Run a SQL statement that knows the clean table as observation_archive."""
    result = analyses.query(read_observations(spark, table), statement)
    return write_table(result, save_to) if save_to else result


def _run_query(
    spark: SparkSession, name: str, data: str, save_to: str | None
) -> DataFrame:
    """Run a named query on a data folder."""
    result = all_queries()[name](spark, data)
    return write_table(result, save_to) if save_to else result


_ARGUMENTS: Mapping[str, dict] = {
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "job": {"choices": sorted(STREAM_JOBS)},
    "statement": {"help": "Spark SQL text"},
    "--data": {"required": True, "help": "folder of tables in the conventional layout"},
    "--sheets": {
        "required": True,
        "nargs": "+",
        "action": _HabitatPathsAction,
        "metavar": "HABITAT=PATH",
        "help": "Parquet tables of raw sheet rows",
    },
    "--source": {"required": True, "help": "table or folder to read"},
    "--table": {"required": True, "help": "stored clean table"},
    "--selections": {"required": True, "help": "table of saved filter selections"},
    "--output": {
        "required": True,
        "help": "where to write; earlier results there are replaced",
    },
    "--save-to": {"help": "also store the result there, as Parquet"},
    "--units": {"help": "table of unit names (default: the built-in list)"},
    "--summary": {"help": "stored yearly summary to refresh as well"},
    "--habitat": {
        "help": "habitat of a folder's files (default: the one each path names)"
    },
    "--interval": {
        "help": "keep running, with a batch every so often, such as '5 minutes'"
    },
    "--state-partitions": {
        "type": int,
        "help": "parts of a stream's state; fixed at first start",
    },
    "--date-formats": {
        "nargs": "+",
        "default": (),
        "help": "further patterns, as dd-MMM-yyyy",
    },
    "--temperature-width": {
        "type": float,
        "default": TEMPERATURE_BIN_WIDTH,
        "help": "of a bin",
    },
    "--humidity-width": {
        "type": float,
        "default": HUMIDITY_BIN_WIDTH,
        "help": "of a bin",
    },
    "--file-format": {"choices": RESULT_FORMATS, "default": "parquet"},
    "--compression": {"choices": ("gzip", "none"), "default": WHOLE_TABLE_COMPRESSION},
    "--habitats": {"nargs": "*"},
    "--unit-codes": {"nargs": "*"},
    "--seasons": {"nargs": "*"},
    "--species": {"nargs": "*"},
    "--watchlist-only": {"action": "store_true"},
}

_CLEANING_ARGS = "--output --units --date-formats"
_FILTER_ARGS = "--habitats --unit-codes --seasons --species --watchlist-only"
_BIN_WIDTH_ARGS = "--temperature-width --humidity-width"

_COMMANDS: Mapping[str, tuple[Callable[..., DataFrame | None], str]] = {
    "clean": (jobs.build_clean_table, f"--sheets {_CLEANING_ARGS}"),
    "clean-workbooks": (
        jobs.workbooks_to_clean_table,
        f"--source {_CLEANING_ARGS} --habitat",
    ),
    "clean-sheet-files": (
        jobs.sheet_files_to_clean_table,
        f"--source {_CLEANING_ARGS} --habitat",
    ),
    "consolidate": (jobs.consolidate_all_seasons, "--data --output --date-formats"),
    "redeliveries": (jobs.save_redelivery_changes, "--data --output"),
    "analyses": (jobs.run_analyses, "--table --output --file-format"),
    "charts": (jobs.build_chart_tables, "--table --output --file-format"),
    "report": (jobs.sheets_to_report, f"--sheets {_CLEANING_ARGS}"),
    "dashboard": (
        jobs.refresh_dashboard,
        f"--table --selections --output {_BIN_WIDTH_ARGS}",
    ),
    "explore": (
        _explore_selection,
        f"--table --output {_FILTER_ARGS} {_BIN_WIDTH_ARGS}",
    ),
    "checklist": (jobs.build_species_checklist, "--table --output"),
    "sketches": (jobs.build_diversity_rollup, "--table --output"),
    "export-table": (jobs.export_table, "--table --output --compression"),
    "export-saved": (jobs.export_saved_selections, "--table --selections --output"),
    "export": (_export_selection, f"--table --output {_FILTER_ARGS}"),
    "copy": (jobs.copy_table, "--source --table"),
    "summarise": (_write_summary, "--table --output"),
    "merge": (
        jobs.merge_later_seasons,
        "--sheets --table --units --summary --date-formats",
    ),
    "stream": (
        follow_folder,
        f"job --source {_CLEANING_ARGS} --interval --state-partitions",
    ),
    "sql": (_run_sql, "statement --table --save-to"),
    "query": (_run_query, "name --data --save-to"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pointcount", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        summary = handler.__doc__.splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result, if any."""
    options = vars(_build_parser().parse_args(argv))
    handler = options.pop("run")
    result = handler(build_session(), **options)
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=40)
