"""Test the text quality classifier and the effect of site-level priors on its scores."""

import random

import numpy as np
import pytest

from pointcount.llm import quality
from pointcount.runtime.session import create_literal_df
from tests.comparing import assert_rows
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    random_text,
    make_edge_case_corpus,
)


def create_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, quality int")


def test_recovers_host_and_path_prior_strengths(spark):
    rng, rows = np.random.default_rng(1), []
    for host, host_rate in enumerate(rng.beta(7, 3, 1500)):
        for path_rate in rng.beta(
            20 * host_rate, 20 * (1 - host_rate), rng.integers(1, 8)
        ):
            n = int(rng.integers(1, 60))
            rows.append((host, n, *[float(rng.binomial(n, path_rate))] * 2))
    path_stats_df = create_literal_df(
        spark, rows, "host long, n long, total double, squares double"
    )
    assert quality.estimate_hierarchy(path_stats_df) == pytest.approx(
        (0.7, 10 * 20 / 21, 20), rel=0.15
    )


def test_identical_texts_are_ranked_by_site_posterior(spark):
    label_counts = {
        "good.example/news": (58, 2),
        "good.example/forum": (6, 54),
        "good.example/guides": (57, 3),
        **{f"spam.example/{section}": (1, 59) for section in "abc"},
        **{f"fine.example/{section}": (55, 5) for section in "abc"},
        "tiny.example/a": (0, 1),
    }
    labelled = [
        (site, label)
        for site, (n_good, n_bad) in label_counts.items()
        for label in [1] * n_good + [0] * n_bad
    ]
    test_sites = [
        "good.example/news",
        "fine.example/new",
        "new.example/a",
        "tiny.example/a",
    ]
    test_sites += ["good.example/forum", "spam.example/a"]
    urls = [
        f"https://WWW.{site}/page?q=1"
        for site in test_sites + [site for site, _ in labelled]
    ]
    rows = [(doc_id, "the same text", url) for doc_id, url in enumerate(urls)]
    docs_df = create_literal_df(spark, rows, "doc_id long, text string, url string")
    labels_df = create_labels_df(
        spark, enumerate((label for _, label in labelled), len(test_sites))
    )
    site_cols = quality.url_host("url"), quality.url_section("url")
    actual = collect_by_doc_id(quality.score_quality(docs_df, labels_df, *site_cols))
    scores = [actual[doc_id]["score"] for doc_id in range(len(test_sites))]
    assert (
        scores == sorted(scores, reverse=True) and scores[0] > 0.9 and scores[-1] < 0.05
    )
    assert scores[2] == pytest.approx(
        np.mean([label for _, label in labelled]), abs=0.01
    )


def test_scores_corrupted_texts_long_texts_and_edge_cases(spark):
    rng = random.Random(2)
    # Generate synthetic low-quality examples by deliberately corrupting text.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " ## "),
        lambda text: text[:12] * 30,
    ]
    clean_texts = [random_text(rng, rng.randint(20, 200)) for _ in range(90)]
    corrupted_texts = [corruptions[i % 3](text) for i, text in enumerate(clean_texts)]
    docs_df, texts = make_edge_case_corpus(
        spark, [*clean_texts, *corrupted_texts, clean_texts[0] + " ##" * 300_000]
    )
    rows = [(i, int(i < 90)) for i in range(0, 180, 2)] * 2 + [(None, 1), (1, None)]
    actual = collect_by_doc_id(
        quality.score_quality(docs_df, create_labels_df(spark, rows), "host", "key", 80)
    )
    assert actual.keys() == texts.keys() and all(
        0 <= row["score"] <= 1 for row in actual.values()
    )
    assert [actual[i]["predicted"] for i in range(181)] == [1] * 90 + [0] * 91


def test_empty_labels_give_neutral_scores_and_positive_predictions(spark):
    docs_df = documents(spark, ["a", None])
    result_df = quality.score_quality(
        docs_df, create_labels_df(spark, []), "text", "text"
    )
    assert_rows(
        result_df.select("doc_id", "score", "predicted"), [(0, 0.5, 1), (1, 0.5, 1)]
    )
