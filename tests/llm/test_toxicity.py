"""Test the factorization machine's scores, gradients and learning of feature interactions.

The insults and groups are synthetic test data.
"""

import random
import tracemalloc
from itertools import combinations

import numpy as np
import pytest

from pointcount.llm import factorization, toxicity
from pointcount.llm.factorization import FactorizationMachine
from pointcount.runtime.session import create_literal_df
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    random_text,
    make_edge_case_corpus,
)


def create_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, toxic int")


def test_scores_match_pairwise_sum_and_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    model = FactorizationMachine(
        *(rng.normal(0, 0.5, shape) for shape in (1, 5, (5, 3)))
    )
    x, y = rng.random((4, 5)), np.array([0, 1, 1, 0])
    dot_products = model.factors @ model.factors.T
    interactions = sum(
        dot_products[i, j] * x[:, i] * x[:, j] for i, j in combinations(range(5), 2)
    )
    expected = 1 / (1 + np.exp(-model.bias - x @ model.weights - interactions))
    assert model.probabilities(x) == pytest.approx(expected)

    def log_loss():
        return -np.log(abs(1 - y - model.probabilities(x))).mean()

    for param, gradient in zip(model, model.gradients(x, y), strict=True):
        base_loss = log_loss()
        param.flat[-1] += 1e-7
        assert (log_loss() - base_loss) / 1e-7 == pytest.approx(
            gradient.flat[-1], abs=1e-5
        )


def test_learns_xor_only_with_interaction_terms(spark):
    rng = random.Random(2)
    is_toxic = {("vile", "gnomes"): 1, ("vile", "germs"): 0, ("mock", "gnomes"): 0}
    is_toxic["mock", "germs"] = 1
    cases = rng.choices(list(is_toxic), k=1600)
    docs_df = documents(
        spark, [f"{first} {random_text(rng, 12)} {second}" for first, second in cases]
    )
    labels_df = create_labels_df(
        spark, [(i, is_toxic[case]) for i, case in enumerate(cases[:1200])]
    )

    def held_out_accuracy(rank):
        actual = collect_by_doc_id(
            toxicity.score(docs_df, toxicity.train(docs_df, labels_df, 1000, rank))
        )
        return np.mean(
            [actual[i]["predicted"] == is_toxic[cases[i]] for i in range(1200, 1600)]
        )

    assert held_out_accuracy(rank=8) > 0.98
    assert held_out_accuracy(rank=0) < 0.8


def test_scores_unseen_inflections_long_texts_and_edge_cases(spark):
    rng = random.Random(3)
    clean_texts = [random_text(rng, 20) for _ in range(300)]
    toxic_texts = [
        f"{random_text(rng, 20)} blockhead{rng.choice('sy')}" for _ in range(60)
    ]
    long_text = random_text(rng, 100_000)
    unseen_texts = ["BLOCKHEADED!", long_text, long_text + " blockheads" * 5000]
    docs_df, texts = make_edge_case_corpus(
        spark, [*clean_texts, *toxic_texts, *unseen_texts]
    )
    rows = [(i, int(i >= 300)) for i in range(360)] * 2 + [
        (None, 1),
        (5, None),
        (999, 1),
        (6, 7),
    ]
    actual = collect_by_doc_id(
        toxicity.score(docs_df, toxicity.train(docs_df, create_labels_df(spark, rows)))
    )
    assert actual.keys() == texts.keys() and all(
        0 <= row["score"] <= 1 for row in actual.values()
    )
    assert {i for i, row in actual.items() if row["predicted"]} == {
        *range(300, 361),
        362,
    }


def test_empty_labels_give_non_toxic_predictions(spark):
    docs_df = documents(spark, ["anything", None])
    actual = collect_by_doc_id(
        toxicity.score(docs_df, toxicity.train(docs_df, create_labels_df(spark, [])))
    )
    assert [(row["score"], row["predicted"]) for row in actual.values()] == [(0, 0)] * 2


@pytest.mark.parametrize("ending", ["", " copy{}"], ids=["exact", "near"])
def test_training_is_robust_to_duplicated_long_texts(spark, ending):
    rng = random.Random(4)
    insults = [f"{letter}oaf" for letter in "bcdfghjklm"]
    labels = [int(i % 5 == 0) for i in range(800)]
    texts = [
        f"{random_text(rng, 30)} {rng.choice(insults) * toxic}" for toxic in labels
    ]
    long_text = " ".join(f"w{i}" for i in range(3000))
    docs_df = documents(
        spark, [*texts, *(long_text + ending.format(i) for i in range(300))]
    )
    rows = [*enumerate(labels[:600]), *((i, 0) for i in range(800, 1100))]
    actual = collect_by_doc_id(
        toxicity.score(docs_df, toxicity.train(docs_df, create_labels_df(spark, rows)))
    )
    assert (
        np.mean([actual[i]["predicted"] for i in range(600, 800) if labels[i]]) > 0.95
    )
    assert (
        np.mean([actual[i]["predicted"] for i in range(600, 800) if not labels[i]])
        < 0.02
    )


def test_training_sample_is_deduplicated_with_majority_label(spark):
    docs_df = documents(spark, ["good day", "you blockhead", *["good day"] * 200])
    unique_rows = [(0, 0), (1, 1)]
    duplicated_rows = [*unique_rows, *((i, int(i < 10)) for i in range(2, 202))]
    models = [
        toxicity.train(docs_df, create_labels_df(spark, rows), max_rows=2)
        for rows in (unique_rows, duplicated_rows)
    ]
    assert all(map(np.array_equal, *(model.machine for model in models)))


def test_learns_interactions_of_infrequent_individually_uninformative_words(spark):
    rng = random.Random(5)
    is_toxic = {"vile gnomes": 1, "vile germs": 0, "mock gnomes": 0, "mock germs": 1}
    cases = [*is_toxic.items(), *[("blockhead", 1), ("", 0)] * 2] * 500
    # These words have a document frequency of 1/3, versus only 1/4 for each word in a pair.
    common_words = [f"w{i}" for i in range(150)]
    docs_df = documents(
        spark,
        [" ".join([*rng.sample(common_words, 50), phrase]) for phrase, _ in cases],
    )
    labels_df = create_labels_df(
        spark, [(i, toxic) for i, (_, toxic) in enumerate(cases[:3200])]
    )
    actual = collect_by_doc_id(
        toxicity.score(docs_df, toxicity.train(docs_df, labels_df))
    )
    held_out_ids = [i for i in range(3200, 4000) if cases[i][0] in is_toxic]
    assert np.mean([actual[i]["predicted"] == cases[i][1] for i in held_out_ids]) > 0.98


def test_training_memory_does_not_grow_with_sample_size(spark, monkeypatch):
    monkeypatch.setattr(factorization, "STEPS", 1)
    words = " ".join(f"w{i}" for i in range(1000))

    def measure_peak_memory_mb(num_docs):
        docs_df = spark.range(num_docs).selectExpr(
            "id AS doc_id", f"concat(id, ' {words}') AS text"
        )
        tracemalloc.start()
        try:
            toxicity.train(docs_df, docs_df.selectExpr("doc_id", "doc_id % 2 AS toxic"))
            return tracemalloc.get_traced_memory()[1] / 1e6
        finally:
            tracemalloc.stop()

    # Holding all features of the larger sample in memory would take 64 MB.
    assert measure_peak_memory_mb(8000) < measure_peak_memory_mb(200) + 20
