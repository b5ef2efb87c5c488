"""Test PII seed matches against reference regexes, and the matches added by bootstrapping.

All addresses and numbers are synthetic test data.
"""

import random
import re

from pointcount.llm import queries
from pointcount.llm.personal_data import find_personal_data
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    read_sample_texts,
    sha256,
    make_edge_case_corpus,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def expected_seeds(text):
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def collect_spans(result_df, is_seed):
    return {
        doc_id: [
            (s["kind"], s["start"], s["end"])
            for s in row["spans"]
            if s["is_seed"] == is_seed
        ]
        for doc_id, row in collect_by_doc_id(result_df).items()
    }


def test_seeds_match_reference_on_random_texts_and_edge_cases(spark):
    rng = random.Random(1)
    parts = [
        "a@b.c",
        "x.y",
        "4111 1111 1111 1111",
        "4111111111111111",
        "10.0.0.255",
        "1.2.3.256",
    ]
    parts += ["+1 (555) 010-0199", "0007.8", "😀", "é", "\n", "12", *"@._-+ ()0a  "]
    docs_df, texts = make_edge_case_corpus(
        spark, ["".join(rng.choices(parts, k=25)) for _ in range(400)]
    )
    expected = {doc_id: expected_seeds(text) for doc_id, text in texts.items()}
    assert collect_spans(find_personal_data(docs_df, steps=1), is_seed=True) == expected


def test_long_repetitive_input_does_not_hang_or_overflow(spark):
    prefixes = [
        part * 100_000
        for part in ("a", "1", "1 ", "a.", "1-", "@", "(", "a/", "+", "_")
    ]
    texts = [f"{prefix}, x@example.org" for prefix in prefixes] + ["1.2.3.4, " * 20_000]
    actual = collect_spans(
        find_personal_data(documents(spark, texts), steps=1), is_seed=True
    )
    for doc_id, prefix in enumerate(prefixes):
        assert actual[doc_id] == [("email", len(prefix) + 2, len(prefix) + 15)]
    assert actual[len(prefixes)] == [("ip", 9 * i, 9 * i + 7) for i in range(20_000)]


def test_bootstrapping_learns_new_patterns_from_discovered_identifiers(spark):
    local_numbers = [f"(020) 7946 01{number:02}" for number in range(12)]
    texts = [
        *(f"Call me on +44 20 7946 09{number:02}" for number in range(90)),
        *(f"call me on {number}" for number in local_numbers),
        *(f"Reception: {number}" for number in local_numbers),
        "Reception: 555-0142",
        *(f"Write to user{number}@example.org" for number in range(9)),
        "write to jo[at]example.org, please",
        *["Order +44 20 7946 0900"] * 30,
        *(f"Order {number}-2024" for number in range(100, 104)),
        "call me on 2",
    ]

    def discover_identifiers(steps):
        spans = collect_spans(
            find_personal_data(documents(spark, texts), steps), is_seed=False
        )
        return {
            (kind, texts[i][start:end]) for i in spans for kind, start, end in spans[i]
        }

    first_step_matches = {
        ("email", "jo[at]example.org"),
        *(("phone", number) for number in local_numbers),
    }
    assert discover_identifiers(steps=1) == first_step_matches
    assert discover_identifiers(steps=3) == first_step_matches | {("phone", "555-0142")}


def test_sample_corpus_matches_reference(spark, sample_data):
    actual = collect_by_doc_id(queries.personal_data(spark, sample_data))
    for doc_id, text in read_sample_texts(sample_data).items():
        seeds, row = expected_seeds(text), actual.pop(doc_id)
        serialized_seeds = [":".join(map(str, seed)) for seed in seeds]
        assert row["base_sha256"] == sha256(",".join(serialized_seeds))
        assert set(serialized_seeds) <= set(row["spans"].split(","))
        assert all(
            row[f"n_{kind}"] == sum(s[0] == kind for s in seeds)
            for kind in REFERENCE_PATTERNS
        )
    assert not actual
