"""The dashboard's filters, for one selection or for a whole table of saved ones.

Habitats, units and seasons each allow any non-null value until a list is chosen, and nothing when
that list is empty. Species are optional: no list and an empty list both allow every row.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointcount.functions.columns import all_of, any_of
from pointcount.operators import distinct_values, enrich, number_rows, tally
from pointcount.operators.filters import is_in_allowed_values
from pointcount.runtime.sizing import fits_broadcast
from pointcount.schema import COMMON_NAME, HABITAT, UNIT, WATCHLIST

SELECTION = "selection_id"

# Selections too many to broadcast meet the records in this many parts of a shuffle.
WILDCARD_SALT_BUCKETS = 256

# A scan that has to test more selections than this gains nothing over the join that follows it.
MAX_PUSHDOWN_SELECTIONS = 64

FACETS = {"habitat": HABITAT, "unit": UNIT, "season": "season", "species": COMMON_NAME}


def facet_options(observations: DataFrame) -> DataFrame:
    """The values that each filter offers, with their alphabetical ``position``."""
    facets = observations.select(
        *(F.col(column).alias(name) for name, column in FACETS.items())
    )
    values = distinct_values(
        facets.unpivot([], list(FACETS), "facet", "value"), "value", ["facet"]
    )
    return number_rows(values, ["value"], by=["facet"])


def _is_selected(habitats, units, seasons, species, watchlist_only) -> Column:
    chosen = {HABITAT: habitats, UNIT: units, "season": seasons}
    if species:
        chosen[COMMON_NAME] = species
    conditions = [
        is_in_allowed_values(column, values) for column, values in chosen.items()
    ]
    return all_of([*conditions, F.col(WATCHLIST)] if watchlist_only else conditions)


def select_observations(
    observations: DataFrame,
    habitats: Collection[str] | None = None,
    units: Collection[str] | None = None,
    seasons: Collection[str] | None = None,
    species: Collection[str] | None = None,
    watchlist_only: bool = False,
) -> DataFrame:
    """The records of one selection. All of its conditions are pushed down to the scan."""
    return observations.filter(
        _is_selected(habitats, units, seasons, species, watchlist_only)
    )


def push_down_selection_filters(
    observations: DataFrame, selections: DataFrame
) -> DataFrame:
    """Let the scan skip the records that none of a few saved selections wants. Starts a job."""
    if not fits_broadcast(selections):
        return observations
    choices = selections.select(
        "habitats", "units", "seasons", "species", "watchlist_only"
    )
    rows = choices.take(MAX_PUSHDOWN_SELECTIONS + 1)
    if len(rows) > MAX_PUSHDOWN_SELECTIONS:
        return observations
    return observations.filter(
        any_of([F.lit(False), *(_is_selected(*row) for row in rows)])
    )


def _matches_filter(choices: str, column: str) -> Column:
    return F.col(choices).isNull() | F.array_contains(choices, F.col(column))


def _unit_join_key(code: Column) -> Column:
    """A unit's join key, which cannot be mistaken for a salt."""
    return F.concat(F.lit("unit "), code)


def match_selections(observations: DataFrame, selections: DataFrame) -> DataFrame:
    """Every record once for each saved selection that it falls in, with that ``selection_id``.

    One scan serves all selections. They are looked up by unit: a record is tested only against
    those that name its unit, and against those that leave the unit open, which are filed under
    salts instead. A broadcast needs just one salt.
    """
    if fits_broadcast(selections):
        selections = F.broadcast(selections)
        salts = 1
        salt = F.lit(0)
    else:
        salts = WILDCARD_SALT_BUCKETS
        salt = F.pmod(F.hash(*FACETS.values()), salts)
    all_salts = F.sequence(F.lit(0), F.lit(salts - 1)).cast("array<string>")
    keys = F.coalesce(F.transform(F.array_distinct("units"), _unit_join_key), all_salts)
    filters = selections.select(
        SELECTION,
        F.explode(keys).alias("_filter_key"),
        F.col("habitats").alias("_habitats"),
        F.col("seasons").alias("_seasons"),
        F.when(F.size("species") > 0, F.col("species")).alias("_species"),
        F.col("watchlist_only").alias("_watchlist_only"),
    )
    records = select_observations(observations).withColumn(
        "_record_key",
        F.explode(F.array(salt.cast("string"), _unit_join_key(F.col(UNIT)))),
    )
    matches = all_of(
        [
            F.col("_record_key") == F.col("_filter_key"),
            ~F.col("_watchlist_only") | F.col(WATCHLIST),
            _matches_filter("_habitats", HABITAT),
            _matches_filter("_seasons", "season"),
            _matches_filter("_species", COMMON_NAME),
        ]
    )
    helpers = [name for name in filters.columns if name != SELECTION]
    return filters.join(records, matches).drop("_record_key", *helpers)


def preaggregate_by_selection(
    observations: DataFrame, selections: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Like :func:`match_selections`, for results that only count records by some ``columns``.

    Records are tallied before they meet the selections, so that a further selection costs a pass
    over the tally and not over the records. Habitat, unit, season and watchlist status are always
    among the columns.
    """
    needed = list(dict.fromkeys([*FACETS.values(), WATCHLIST, *columns]))
    if COMMON_NAME in columns:
        return match_selections(tally(observations, needed), selections)
    # The species that no selection names are all alike to the filters, and are tallied as one.
    named = selections.select(F.explode("species").alias(COMMON_NAME)).distinct()
    marked = enrich(
        observations, named.withColumn("_named", F.col(COMMON_NAME)), COMMON_NAME
    )
    counts = tally(marked.withColumn(COMMON_NAME, F.col("_named")), needed)
    return match_selections(counts, selections).drop(COMMON_NAME)
