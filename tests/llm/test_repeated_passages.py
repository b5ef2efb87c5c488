"""Test repeated passage removal against a brute-force sliding-window implementation."""

import random

import pytest

from pointcount.llm import queries
from pointcount.llm.repeated_passages import (
    remove_indexed_repeats,
    remove_repeated_passages,
)
from pointcount.llm.suffix_arrays import SuffixIndex
from pointcount.runtime.scratch import Workspace
from tests.comparing import assert_rows
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    random_text,
    read_sample_texts,
    sha256,
    make_edge_case_corpus,
)


def brute_force(texts, min_length=50):
    seen, expected = set(), {}
    for doc_id in sorted(texts):
        data, spans = texts[doc_id].encode(), []
        windows = [
            data[start : start + min_length]
            for start in range(len(data) - min_length + 1)
        ]
        for start in (start for start, window in enumerate(windows) if window in seen):
            if not spans or start > spans[-1]["end"]:
                spans.append({"start": start})
            spans[-1]["end"] = start + min_length
        seen.update(windows)
        boundaries = [
            0,
            *(offset for span in spans for offset in span.values()),
            len(data),
        ]
        retained_bytes = b"".join(
            data[a:b] for a, b in zip(boundaries[::2], boundaries[1::2], strict=True)
        )
        expected[doc_id] = {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "spans": spans,
            "kept": retained_bytes,
        }
    return expected


def generate_overlapping_texts(rng, count):
    source, texts = random_text(rng, 400), []
    for _ in range(count):
        starts = [rng.randrange(len(source)) for _ in range(rng.randint(0, 3))]
        excerpts = [source[start : start + rng.randint(30, 90)] for start in starts]
        texts.append(random_text(rng, rng.randint(0, 12)).join(["", *excerpts, ""]))
    return texts


def test_handles_overlaps_duplicates_periodic_texts_and_edge_cases(spark):
    rng = random.Random(1)
    window = "".join(rng.choices("abcdefgh", k=50))
    long_text = random_text(rng, 60_000)
    edge_cases = [
        window[:25],
        window[25:],
        window,
        window[:49],
        f"<{window}>",
        window * 2,
        "\x00" * 70,
    ]
    periodic = [
        "z" * 300,
        "z" * 50,
        "xy" * 90,
        "yx" * 40 + "\x00" * 55,
        random_text(rng, 30) * 3,
    ]
    docs_df, texts = make_edge_case_corpus(
        spark,
        [
            *generate_overlapping_texts(rng, 150),
            *edge_cases,
            *periodic,
            long_text,
            long_text[-70:],
            "! " + long_text,
        ],
    )
    assert collect_by_doc_id(remove_repeated_passages(docs_df)) == brute_force(texts)


def test_matches_reference_when_common_phrase_skews_shards(spark, tmp_path):
    rng = random.Random(2)
    phrase = "the very same opening words of every page "
    texts = dict(
        enumerate(
            random_text(rng, 2) + phrase + random_text(rng, 3) for _ in range(1500)
        )
    )
    index = SuffixIndex(Workspace(spark, str(tmp_path)), shards=48)
    index.add(documents(spark, texts))
    assert len(index.crowded_shards())
    assert collect_by_doc_id(
        remove_indexed_repeats(documents(spark, texts), index)
    ) == brute_force(texts)


def test_equal_size_index_levels_merge_and_persist_after_reopening(spark, tmp_path):
    texts = dict(enumerate(generate_overlapping_texts(random.Random(3), 60)))
    sizes = []
    for batch in (range(40, 60), range(0, 1), range(0), range(1, 25), range(25, 40)):
        index = SuffixIndex(Workspace(spark, str(tmp_path)), shards=32, min_length=20)
        index.add(documents(spark, {doc_id: texts[doc_id] for doc_id in batch}))
        sizes.append(index.level_sizes)
    assert sizes == [[1], [2], [2, 1], [4], [4, 1]]
    assert collect_by_doc_id(
        remove_indexed_repeats(documents(spark, texts), index)
    ) == brute_force(texts, 20)


def test_rejects_min_length_below_eight_bytes(spark, tmp_path):
    with pytest.raises(ValueError, match="at least 8"):
        SuffixIndex(Workspace(spark, str(tmp_path)), min_length=7)


def test_sample_corpus_matches_reference(spark, sample_data):
    rows = map(dict.values, brute_force(read_sample_texts(sample_data)).values())
    expected = [
        (doc_id, size, size - len(retained_bytes), len(spans), sha256(retained_bytes))
        for doc_id, size, spans, retained_bytes in rows
    ]
    assert_rows(queries.repeated_passages(spark, sample_data), expected)
