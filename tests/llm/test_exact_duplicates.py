"""Test the cuckoo filter, and check the digest index against in-memory grouping."""

import random

import numpy as np
from pyspark.sql import functions as F

from pointcount.llm import exact_duplicates
from pointcount.llm.cuckoo import CuckooFilter
from pointcount.llm.exact_duplicates import DigestIndex, find_exact_duplicates
from pointcount.runtime.scratch import Workspace
from tests.comparing import assert_rows
from tests.llm.corpora import documents, random_text, sha256, make_edge_case_corpus


def expected_duplicate_groups(texts):
    groups = {}
    for doc_id, text in texts.items():
        groups.setdefault(text.encode().lower(), []).append(doc_id)
    return [
        (doc_id, max(ids), len(ids), doc_id == max(ids), sha256(text))
        for text, ids in groups.items()
        for doc_id in ids
    ]


def test_cuckoo_filter_handles_overflow_resize_and_delete():
    keys, absent_keys = np.arange(60_000, dtype=np.uint64).reshape(2, -1)
    cuckoo = CuckooFilter(np.zeros(0, np.uint16))
    assert cuckoo.insert(keys[:40]) and not cuckoo.insert(keys[40:100])
    cuckoo.grow(keys)
    assert cuckoo.buckets.size == 2**15 and cuckoo.contains(keys).all()
    assert cuckoo.contains(absent_keys).mean() < 0.001
    cuckoo.delete(keys[::2])
    assert (
        cuckoo.contains(keys[1::2]).all() and cuckoo.contains(keys[::2]).mean() < 0.001
    )
    cuckoo.delete(keys[1::2])
    assert not cuckoo.buckets.any()


def test_deduplication_handles_casing_long_texts_skew_and_edge_cases(spark):
    long_text = random_text(random.Random(1), 200_000)
    numbered_texts = [f"text {i % 15_000}" for i in range(20_000)]
    case_variants = [
        "Élan Vital",
        "Élan vital",
        "élan vital",
        "plain",
        "PLAIN",
        "plain ",
    ]
    df, texts = make_edge_case_corpus(
        spark,
        [
            *case_variants,
            long_text,
            long_text,
            long_text + ".",
            *numbered_texts,
            *["hot"] * 9000,
        ],
    )
    assert_rows(find_exact_duplicates(df), expected_duplicate_groups(texts))


def test_key_collisions_are_resolved_by_content(spark, monkeypatch):
    monkeypatch.setattr(
        exact_duplicates, "digest_key", lambda digest: F.xxhash64(digest) % 3
    )
    texts = {doc_id: f"text {doc_id % 25}" for doc_id in range(40)}
    assert_rows(
        find_exact_duplicates(documents(spark, texts)), expected_duplicate_groups(texts)
    )


def test_index_supports_insert_delete_and_lookup_across_runs(spark, tmp_path):
    def open_index():
        return DigestIndex(Workspace(spark, str(tmp_path)), buckets=2)

    first_batch = {doc_id: f"text {doc_id}" for doc_id in range(300)}
    second_batch = {doc_id: f"TEXT {doc_id - 299}" for doc_id in range(300, 2000)}
    open_index().insert(documents(spark, first_batch))
    open_index().insert(documents(spark, {0: "a live id is skipped", **second_batch}))
    deleted_ids = [0, 300, 2, 301, *range(1000, 1900), 77_777]
    open_index().delete(documents(spark, dict.fromkeys(deleted_ids)))

    remaining_docs = {
        doc_id: text
        for doc_id, text in (first_batch | second_batch).items()
        if doc_id not in deleted_ids
    }
    assert_rows(open_index().groups(), expected_duplicate_groups(remaining_docs))
    lookup_df = documents(spark, ["text 0", "text 1", "text 2", "Text 3", "unseen"])
    assert_rows(open_index().look_up(lookup_df), [(1, 1, 1), (3, 302, 2)])
