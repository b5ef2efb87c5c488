"""Tests for models using brute-force references, optimality conditions or held-out accuracy."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pointcount.models import communities, queries, survey_counts
from pointcount.models.communities import plot_communities
from pointcount.models.habitat import habitat_classifier
from pointcount.models.observers import observer_adjusted_richness, observer_networks
from pointcount.models.survey_counts import TERMS, survey_count_model
from pointcount.runtime import scratch, storage
from pointcount.sources.data_folder import read_archive
from pointcount.vocabulary import DISTURBANCE_LEVELS
from tests.builders import create_df, read_rows, record
from tests.comparing import assert_rows, collect_rows


@pytest.fixture(params=["sample_data", "awkward_data"], scope="module")
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def records(data_dir):
    return read_rows(data_dir, "observation_archive")


def group_records(records, *keys):
    """Group records by ``keys``, which may include the derived ``day``, skipping null keys."""
    groups = defaultdict(list)
    for row in records:
        values = {**row, "day": row["date"] and row["date"].date()}
        key = tuple(values[column] for column in keys)
        if None not in key:
            groups[key].append(row)
    return groups


def group_by_survey(records):
    return group_records(records, "plot_name", "location_type", "day")


def distinct_species(rows):
    return {row["scientific_name"] for row in rows} - {None}


def expected_networks(records):
    networks = []
    for (observer,), rows in group_records(records, "observer").items():
        observers, plots = {observer}, {row["plot_name"] for row in rows} - {None}
        for overlapping in [network for network in networks if network[1] & plots]:
            networks.remove(overlapping)
            observers, plots = observers | overlapping[0], plots | overlapping[1]
        if plots:
            networks.append((observers, plots))
    return [
        (member, min(members), len(members), len(plots))
        for members, plots in networks
        for member in members
    ]


def test_observer_networks_match_reference(spark, data_dir, records):
    assert_rows(queries.observer_networks(spark, data_dir), expected_networks(records))


def test_observer_networks_handle_long_chains_and_hubs_across_tasks(spark):
    names = [f"observer {i}" for i in range(260)]
    random.Random(3).shuffle(names)
    visits = [
        (names[i + step], f"chain {i}")
        for i in range(150)
        if i != 90
        for step in (0, 1)
    ]
    visits += [(name, "hub") for name in names[160:250]] + [
        (name, name) for name in names[250:]
    ]
    rows = [record(observer=observer, plot_name=plot) for observer, plot in visits]
    assert_rows(
        observer_networks(create_df(spark, rows), edges_per_task=60),
        expected_networks(rows),
    )


def expected_adjusted_richness(records):
    surveys = group_records(records, "plot_name", "observer", "day")
    nodes = sorted(
        {node for p, o, _ in surveys for node in (("plot", p), ("observer", o))}
    )
    design = np.array(
        [[n in (("plot", p), ("observer", o)) for n in nodes] for p, o, _ in surveys]
    )
    design = design.astype(float)
    richness = np.array([len(distinct_species(r)) for r in surveys.values()])
    normal_matrix = design.T @ design + 5 * np.eye(len(nodes))
    adjusted = richness.mean() + np.linalg.solve(
        normal_matrix, design.T @ (richness - richness.mean())
    )
    sample_sizes = design.sum(axis=0)
    means = design.T @ richness / sample_sizes
    return [
        (*node, int(n), m, a)
        for node, n, m, a in zip(nodes, sample_sizes, means, adjusted)
    ]


def test_adjusted_richness_matches_reference(spark, data_dir, records):
    result_df = queries.observer_adjusted_richness(spark, data_dir)
    assert_rows(result_df, expected_adjusted_richness(records))


def test_adjusted_richness_matches_reference_across_tasks(spark):
    rng = random.Random(4)
    rows = [
        record(
            plot_name=f"plot {plot}",
            observer=rng.choice(
                [f"local {plot // 4}", f"local {plot // 4}", "coordinator"]
            ),
            date=dt.datetime(2020, 5, rng.randint(1, 4)),
            scientific_name=rng.choice([None, *"abcdefgh"]),
        )
        for plot in range(10)
        for _ in range(25)
    ]
    result_df = observer_adjusted_richness(create_df(spark, rows), links_per_task=8)
    assert_rows(result_df, expected_adjusted_richness(rows))


def test_plot_cover_matches_greedy_set_cover(spark, data_dir, records):
    watchlist_records = [row for row in records if row["pif_watchlist_status"]]
    species_by_plot = defaultdict(set)
    for plot, species in group_records(watchlist_records, "plot_name", "common_name"):
        species_by_plot[plot].add(species)
    covered, expected = set(), []
    while len(expected) < 15:
        plot = min(
            species_by_plot,
            key=lambda name: (-len(species_by_plot[name] - covered), name),
        )
        if not (new_species := species_by_plot[plot] - covered):
            break
        covered |= new_species
        expected.append((len(expected) + 1, plot, len(new_species), len(covered)))
    assert collect_rows(queries.watchlist_plot_cover(spark, data_dir)) == expected


def test_classifier_scores_every_held_out_survey_using_only_its_species(
    spark, data_dir, records
):
    species_by_survey = {
        survey: frozenset(distinct_species(rows))
        for survey, rows in group_by_survey(records).items()
        if survey[1] in ("Forest", "Grassland")
        and survey[2].year >= 2021
        and distinct_species(rows)
    }
    predictions = collect_rows(queries.habitat_classifier(spark, data_dir))
    assert {row[:3]: row[3] for row in predictions} == {
        key: len(names) for key, names in species_by_survey.items()
    }
    assert all(
        0 <= p <= 1 and (p > 0.5) == (predicted == "Grassland")
        for *_, p, predicted in predictions
    )
    assert len({(species_by_survey[row[:3]], row[4]) for row in predictions}) == len(
        set(species_by_survey.values())
    )


def test_classifier_accuracy_on_held_out_surveys(spark, sample_data):
    predictions = collect_rows(queries.habitat_classifier(spark, sample_data))
    recalls = [
        np.mean([r[5] == h for r in predictions if r[1] == h])
        for h in ("Forest", "Grassland")
    ]
    assert np.mean(recalls) >= 0.85


def test_classifier_excludes_held_out_surveys_from_training(spark):
    holdout_date = dt.datetime(2021, 1, 1)
    rows = [
        record(scientific_name="oak"),
        record(scientific_name="hay", location_type="Grassland"),
    ]
    rows += [
        record(date=holdout_date, plot_name=f"{i}", scientific_name="hay")
        for i in range(9)
    ]
    rows += [record(date=holdout_date, plot_name="new", scientific_name="unseen")]
    result_df = habitat_classifier(create_df(spark, rows)).select(
        "grassland_probability", "predicted"
    )
    assert_rows(result_df, [(2 / 3, "Grassland")] * 9 + [(0.5, "Forest")])


def test_count_model_solves_the_likelihood_equations(spark, data_dir, records):
    def mean_in_range(rows, column, lower, upper):
        values = [
            row[column]
            for row in rows
            if row[column] is not None and lower <= row[column] <= upper
        ]
        return np.mean(values) if values else math.nan

    design, bird_counts = [], []
    for (_, habitat, _), rows in group_by_survey(records).items():
        disturbances = {row["disturbance"] for row in rows}
        levels = [
            i for i, level in enumerate(DISTURBANCE_LEVELS) if level in disturbances
        ]
        scaled_temp = (mean_in_range(rows, "temperature", -20, 120) - 20) / 10
        scaled_humidity = (mean_in_range(rows, "humidity", 0, 100) - 70) / 10
        if levels and not math.isnan(scaled_temp + scaled_humidity):
            design.append(
                [
                    1,
                    habitat == "Grassland",
                    scaled_temp,
                    scaled_humidity,
                    *np.eye(4)[max(levels), 1:],
                ]
            )
            bird_counts.append(len(rows))
    actual = collect_rows(queries.survey_count_model(spark, data_dir))
    assert [(term, n) for term, _, n in actual] == [
        (t, len(bird_counts)) for t in ("intercept", *TERMS)
    ]
    design = np.array(design)
    assert [ratio is not None for _, ratio, _ in actual[1:]] == list(
        np.ptp(design, axis=0)[1:] > 0
    )
    fitted = np.exp(design @ np.log([ratio or 1 for _, ratio, _ in actual]))
    assert np.abs(design.T @ (bird_counts - fitted)).max() < 1e-8 * sum(bird_counts)


def test_count_model_fits_the_mean_when_predictors_are_constant(spark):
    rows = [record(temperature=0.1)] * 3 + [
        record(temperature=0.1, plot_name="other")
    ] * 6
    expected = [("intercept", 4.5, 2), *((term, None, 2) for term in TERMS)]
    assert_rows(survey_count_model(create_df(spark, rows)), expected)


def test_count_model_fits_group_means_when_reference_level_is_absent(spark):
    slight, moderate = DISTURBANCE_LEVELS[1:3]
    surveys = {"a": (slight, 2), "b": (slight, 4), "c": (moderate, 9)}
    rows = [
        record(plot_name=p, disturbance=d)
        for p, (d, n) in surveys.items()
        for _ in range(n)
    ]
    ratios = {
        term: value
        for term, value, _ in collect_rows(survey_count_model(create_df(spark, rows)))
    }
    fitted = [ratios["intercept"] * ratios[term] for term in ("slight", "moderate")]
    assert fitted == pytest.approx([3, 9], rel=1e-4)


def test_count_model_converges_with_an_extreme_outlier(spark, sample_data):
    outlier_df = create_df(
        spark, [record(temperature=119.0, disturbance=DISTURBANCE_LEVELS[3])]
    )
    replicated_df = outlier_df.withColumn(
        "copy", F.explode(F.expr("sequence(1, 3000000)"))
    ).drop("copy")
    observations_df = read_archive(spark, sample_data).union(replicated_df)
    ratios = [
        ratio for _, ratio, _ in collect_rows(survey_count_model(observations_df))
    ]
    bird_counts, *terms = np.array(
        collect_rows(survey_counts._build_design_matrix(observations_df))
    ).T
    design = np.array([np.ones_like(bird_counts), *terms])
    assert (
        np.abs(design @ (bird_counts - np.exp(np.log(ratios) @ design))).max()
        < 1e-8 * bird_counts.sum()
    )


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def best_known_cost(points, k, num_starts=25):
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_starts):
        centroids = rng.choice(points, k, replace=False)
        for _ in range(12):
            labels = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def test_communities_form_a_valid_low_cost_clustering(spark, data_dir, records):
    plots = group_records(
        [r for r in records if distinct_species([r])], "plot_name", "location_type"
    )
    actual = collect_rows(queries.plot_communities(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(rows) for key, rows in plots.items()
    }
    species = sorted(distinct_species(records))
    species_counts = [
        Counter(r["scientific_name"] for r in plots[row[:2]]) for row in actual
    ]
    profiles = np.array(
        [
            [counts[name] / counts.total() for name in species]
            for counts in species_counts
        ]
    )
    labels = np.array([row[3] for row in actual])
    distances = np.array([row[4] for row in actual])
    assert set(labels) == set(range(6))
    sq_distances = squared_distances(
        profiles, np.array([profiles[labels == i].mean(0) for i in range(6)])
    )
    assert distances == pytest.approx(
        np.sqrt(sq_distances[range(len(actual)), labels]), abs=1e-9
    )
    assert np.mean(sq_distances.argmin(axis=1) == labels) >= 0.95
    assert best_known_cost(profiles, 6) >= 0.7 * (distances**2).sum()


@pytest.mark.parametrize("kinds", [1, 4, 6])
def test_up_to_k_distinct_profiles_get_separate_communities(spark, kinds):
    # The last two profiles are so similar and so rare that k-means tends to miss one.
    profiles = (["a"] * 40 + ["b"] * 40 + ["c"] * 40 + ["d"] * 40)[: 40 * kinds]
    profiles += ["a" * 99 + "b", "a" * 100 + "b"][: max(kinds - 4, 0)]
    rows = [
        record(plot_name=f"{plot}", scientific_name=name)
        for plot, profile in enumerate(profiles)
        for name in profile
    ]
    result_df = (
        plot_communities(create_df(spark, rows))
        .select("community", "distance")
        .distinct()
    )
    assert_rows(result_df, [(community, 0.0) for community in range(kinds)])


@pytest.mark.parametrize("start", [[[0.5, 0.5, 0]], [[0.6, 0.4, 0], [0.4, 0.6, 0]]])
def test_outlier_plot_gets_its_own_community_after_poor_initial_fit(
    spark, monkeypatch, start
):
    monkeypatch.setattr(communities, "_fit", lambda *_: (0.0, np.array(start)))
    rows = [
        record(plot_name=f"{plot}", scientific_name=name)
        for plot, profile in enumerate(["aaabb", "aabbb"] * 20 + ["c"])
        for name in profile
    ]
    cluster_sizes_df = (
        plot_communities(create_df(spark, rows), k=2).groupBy("community").count()
    )
    assert_rows(cluster_sizes_df.select("count"), [(40,), (1,)])


def test_occupancy_estimates_maximize_penalized_likelihood(spark, data_dir, records):
    sites = defaultdict(lambda: defaultdict(list))
    for (plot, habitat, day), rows in group_by_survey(records).items():
        sites[habitat][plot, day.year].append(distinct_species(rows))
    actual = collect_rows(queries.species_occupancy(spark, data_dir))
    detections = group_records(
        records, "location_type", "scientific_name", "plot_name", "day"
    )
    assert sorted(row[:2] for row in actual) == sorted({key[:2] for key in detections})
    grid = 1 / (1 + np.exp(np.linspace(-7, 7, 60)))
    perturbations = np.array([1 - 1e-5, 1, 1 + 1e-5])
    for habitat, species, num_sites, num_detected_sites, occupancy, detection in actual:
        histories = Counter(
            (len(surveys), sum(species in detected for detected in surveys))
            for surveys in sites[habitat].values()
        )
        assert num_sites == histories.total()
        assert num_detected_sites == sum(n for (_, d), n in histories.items() if d)
        psi = np.concatenate([occupancy * perturbations, grid])[:, None]
        p = np.concatenate([detection * perturbations, grid])
        penalized_log_likelihood = np.log(psi * (1 - psi) * p * (1 - p)) + sum(
            n * np.log(psi * p**d * (1 - p) ** (k - d) + (1 - psi) * (d == 0))
            for (k, d), n in histories.items()
        )
        assert penalized_log_likelihood[1, 1] >= penalized_log_likelihood.max() - 1e-12


def test_plot_communities_raises_when_not_converged(spark, sample_data, monkeypatch):
    def fake_fit(profiles, k, seed):
        return 0.0, np.array(
            [row.features.toArray() for row in profiles.sort("plot_name").take(k)]
        )

    monkeypatch.setattr(communities, "_fit", fake_fit)
    monkeypatch.setattr(communities, "MAX_STEPS", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        queries.plot_communities(spark, sample_data)


@pytest.mark.parametrize(("name", "kept"), [("networks", 1), ("adjusted_richness", 2)])
def test_observer_models_run_in_parallel_and_clean_up_scratch_tables(
    spark, awkward_data, monkeypatch, tmp_path, name, kept
):
    dataframe_cls = type(spark.range(0))
    partition_counts = []
    original_repartition = dataframe_cls.repartitionByRange

    def spy_repartition(df, num_partitions, *keys):
        partition_counts.append(num_partitions)
        return original_repartition(df, num_partitions, *keys)

    monkeypatch.setattr(dataframe_cls, "repartitionByRange", spy_repartition)
    # Other applications may be writing to the session's checkpoint directory.
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    getattr(queries, f"observer_{name}")(spark, awkward_data)
    assert min(partition_counts) >= spark.sparkContext.defaultParallelism
    assert len(storage.list_dir(spark, str(tmp_path))) == kept
