"""Test alignment against full-matrix edit distance, and clustering against all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa

from pointcount.llm import alignment, order_minhash, queries
from pointcount.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpora import (
    documents,
    random_text,
    read_sample_texts,
    make_edge_case_corpus,
)


def edit_distance(left, right):
    offsets = row = np.arange(len(right) + 1)
    for symbol in left:
        costs = np.minimum(row[1:] + 1, row[:-1] + (np.asarray(right) != symbol))
        row = np.minimum.accumulate(np.append(row[0] + 1, costs) - offsets) + offsets
    return row[-1]


def shingles(text):
    words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", text.lower())
    return [
        hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, bool(words)))
    ]


def is_near_duplicate(left, right):
    max_length = max(len(left), len(right))
    return bool(set(left) & set(right)) and 5 * edit_distance(left, right) <= max_length


def expected_clusters(texts, is_candidate=lambda a, b: True):
    doc_shingles = {i: shingles(text) for i, text in texts.items()}
    clusters = {i: {i} for i in texts}
    for a, b in combinations(texts, 2):
        if b not in clusters[a]:
            if (
                texts[a] == texts[b]
                or is_candidate(a, b)
                and is_near_duplicate(doc_shingles[a], doc_shingles[b])
            ):
                clusters.update(
                    dict.fromkeys(merged := clusters[a] | clusters[b], merged)
                )
    return [(i, min(ids), len(ids), i == min(ids)) for i, ids in clusters.items()]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def sketches(texts, count=24, length=4):
    return order_minhash.sketches(
        *order_minhash.shingles(pa.array(texts), 5), count, length
    )


def test_banded_alignment_is_exact_within_its_band():
    rng = random.Random(1)
    for _ in range(1500):
        pair = [
            rng.choices(range(rng.randint(2, 5)), k=rng.randint(0, 25)) for _ in "ab"
        ]
        exact = edit_distance(*pair)
        band = rng.randint(0, 20)
        actual = alignment.banded_distance(
            *sorted(pair, key=len), band, strip=rng.randint(1, 9)
        )
        assert actual == exact if exact <= band else actual >= exact
        assert alignment.is_within_edit_distance(*map(np.array, pair), band) == (
            exact <= band
        )


def test_sketches_are_sensitive_to_order_and_repetition():
    rng = random.Random(2)
    blocks = [random_text(rng, 200) + " " for _ in range(8)]
    base, reordered, repeated, similar = sketches(
        [
            "".join(parts)
            for parts in (blocks, blocks[::-1], blocks * 3, [*blocks, "one more"])
        ],
        200,
    )
    assert (base == similar).mean() > 0.95
    assert (base == reordered).mean() < 0.05 and (base == repeated).mean() < 0.05


def test_sketches_have_high_recall_at_threshold_and_are_batch_independent():
    rng = random.Random(3)
    originals = [random_text(rng, 104).split() for _ in range(1000)]
    edited = [
        [w + "x" * (i % 25 == 10) for i, w in enumerate(words)] for words in originals
    ]
    left, right = (
        [" ".join(words) for words in corpus] for corpus in (originals, edited)
    )
    assert edit_distance(shingles(left[0]), shingles(right[0])) == 20
    assert (sketches(left) == sketches(right)).any(axis=1).mean() > 0.98
    assert (sketches(["", "a b", left[5]]) == sketches([left[5], "a b"])[::-1]).all()


def test_clusters_match_all_pairs_comparison(spark):
    rng, texts = random.Random(4), []
    for size in (2, 2, 3, 8, 40):
        original = random_text(rng, 120)
        texts += [
            original,
            *(
                apply_random_edits(rng, original, rng.randint(0, 4))
                for _ in range(size)
            ),
        ]
    for _ in range(15):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    halves = [random_text(rng, 60), random_text(rng, 60)]
    passage = random_text(rng, 70)
    texts += [
        " ".join(halves),
        " ".join(halves[::-1]),
        "Two words",
        "two, words!",
        "?",
        "?",
    ]
    texts += [f"{passage} {random_text(rng, 40)}" for _ in range(30)]
    docs_df, texts = make_edge_case_corpus(spark, texts)
    assert_rows(find_near_duplicates(docs_df), expected_clusters(texts))


def test_clusters_bucket_members_dissimilar_to_bucket_centre(spark):
    rng = random.Random(5)
    passage = random_text(rng, 70)
    originals = [f"{passage} {random_text(rng, 40)}" for _ in range(12)]
    texts = [
        apply_random_edits(rng, original, rng.randint(1, 4))
        for original in originals
        for _ in range(5)
    ]
    buckets = sketches(texts, count=1, length=1)[:, 0]
    result_df = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(sketches=1, sketch_length=1)
    )
    cluster_ids, texts = dict(row[:2] for row in collect_rows(result_df)), dict(
        enumerate(texts)
    )
    bucket_clusters = expected_clusters(texts, lambda a, b: buckets[a] == buckets[b])
    assert all(
        cluster_ids[doc_id] == cluster_ids[root_id]
        for doc_id, root_id, *_ in bucket_clusters
    )
    true_cluster_ids = dict(row[:2] for row in expected_clusters(texts))
    assert all(
        true_cluster_ids[doc_id] == true_cluster_ids[root_id]
        for doc_id, root_id in cluster_ids.items()
    )


def test_long_texts_are_compared_without_truncation(spark):
    rng = random.Random(6)
    prefix = random_text(rng, 30_000)
    suffix = random_text(rng, 30_000)
    texts = [
        prefix + suffix,
        apply_random_edits(rng, prefix + suffix, 50),
        prefix + random_text(rng, 30_000),
    ]
    expected = [(0, 0, 2, True), (1, 0, 2, False), (2, 2, 1, True)]
    assert_rows(find_near_duplicates(documents(spark, texts)), expected)


def test_sample_corpus_matches_reference(spark, sample_data):
    texts = read_sample_texts(sample_data)
    shingle_sets = {doc_id: set(shingles(text)) for doc_id, text in texts.items()}
    expected = expected_clusters(
        texts,
        lambda a, b: 5 * len(shingle_sets[a] & shingle_sets[b]) > len(shingle_sets[a]),
    )
    assert_rows(queries.near_duplicates(spark, sample_data), expected)
