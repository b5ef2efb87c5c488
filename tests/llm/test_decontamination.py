"""Test phrase and proximity search against brute-force reference implementations."""

import random
import re

from pointcount.llm.decontamination import PositionalIndex, find_contamination
from pointcount.runtime.scratch import scratch_space
from pointcount.runtime.session import create_literal_df
from tests.comparing import assert_rows
from tests.llm.corpora import documents, random_text, make_edge_case_corpus


def words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force(texts, items):
    ngram_index = {}
    for item_id, text in items:
        tokens = words(text)
        for start in range(max(len(tokens) - 9, bool(tokens))):
            ngram_index.setdefault(tuple(tokens[start : start + 10]), set()).add(
                item_id
            )
    for doc_id, text in texts.items():
        tokens = words(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(tokens) - size + 1):
                if item_ids := ngram_index.get(tuple(tokens[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(tokens), len(matched_positions), sorted(
            map(str, matched_ids)
        ), bool(matched_positions)


def test_contamination_handles_ngram_overlap_short_items_and_edge_cases(spark):
    rng = random.Random(1)
    passage = random_text(rng, 25).split()
    other_text = random_text(rng, 12)
    items = [
        (9, " ".join(passage)),
        (10, " ".join(passage[5:])),
        (2, other_text),
        (2, other_text),
    ]
    items += [
        (3, "Émile's 42"),
        (4, "la " * 12),
        (5, None),
        (6, "..."),
        (None, "no id here"),
    ]
    texts = [
        f"{random_text(rng, 9)} {', '.join(passage[3:18])}. {other_text}",
        " ".join(passage[:9]),
        " ".join(passage[:10]).replace("a", "A"),
        " ".join([*passage[:7], "changed", *passage[8:16]]),
        "ÉMILE-S_42 and émile's 42",
        "la " * 30,
        "There is no ID here",
        f"{random_text(rng, 100_000)} {other_text}",
    ]
    df, texts = make_edge_case_corpus(spark, texts)
    benchmark = create_literal_df(spark, items, "item_id long, text string")
    assert_rows(find_contamination(df, benchmark), brute_force(texts, items))


def test_proximity_search_matches_brute_force(spark):
    rng = random.Random(2)
    texts = [rng.choices("abcdefgh", k=40) for _ in range(12)]
    phrases = [["a", "b", "c"], ["d"], ["e", "f", "g", "h"], ["a", "zebra"]]
    expected = []
    for doc_id, text in enumerate(texts):
        for phrase, start in (
            (p, s) for p in phrases for s in range(40) if text[s] == p[0]
        ):
            positions = [start]
            for pos, word in enumerate(phrase[1:], start + 1):
                candidates = [pos, pos - 1, pos + 1, pos - 2, pos + 2]
                positions += [p for p in candidates if 0 <= p < 40 and text[p] == word][
                    :1
                ]
            if len(positions) == len(phrase):
                expected.append(
                    (phrase, doc_id, positions, text[start:][: len(phrase)] == phrase)
                )
    with scratch_space(spark, "index") as workspace:
        index = PositionalIndex.build(
            workspace, documents(spark, [" ".join(text) for text in texts])
        )
        actual = index.search(
            create_literal_df(spark, zip(phrases), "words array<string>"), slop=2
        )
        assert_rows(actual, expected)
    assert {is_exact for *_, is_exact in expected} == {True, False}


def test_finds_contamination_when_benchmark_exceeds_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr("pointcount.runtime.sizing.BROADCAST_LIMIT_BYTES", 0)
    texts = {0: "one two three", 1: "three two one"}
    items = [(7, "two three")]
    benchmark = create_literal_df(spark, items, "item_id long, text string")
    assert_rows(
        find_contamination(documents(spark, texts), benchmark),
        brute_force(texts, items),
    )
