"""Test licence matching against a brute-force comparison of all passages and templates."""

import random
import textwrap
from itertools import combinations, pairwise

from pointcount.llm.licence_templates import TEMPLATES
from pointcount.llm.licences import match_licences, scan_licences
from pointcount.runtime.session import create_literal_df
from tests.comparing import assert_rows
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    random_text,
    make_edge_case_corpus,
)


def get_longest_template(licence):
    return max((text for name, text in TEMPLATES if name == licence), key=len)


def test_size_filter_preserves_all_matches(spark):
    rng = random.Random(1)

    def random_letters():
        return " ".join(rng.choices("abcde", k=rng.randint(0, 14)))

    templates = [(f"L{i:02}", random_letters()) for i in range(25)]
    texts = [random_letters() for _ in range(300)]
    expected = []
    for doc_id, text in enumerate(texts):
        matches, a = [], set(pairwise(text.split()))
        for licence, b in (
            (name, set(pairwise(template.split()))) for name, template in templates
        ):
            if a & b and 10 * len(a & b) >= 3 * (len(a) + len(b)):
                matches.append(
                    (-2 * len(a & b) / (len(a) + len(b)), licence, len(a & b))
                )
        expected += [
            (doc_id, "text", 0, name, -neg_score, n)
            for neg_score, name, n in sorted(matches)[:1]
        ]
    rows = [*templates, *templates, (None, "a b"), ("blank", None)]
    templates_df = create_literal_df(spark, rows, "licence string, text string")
    assert len(expected) > 30
    assert_rows(
        match_licences(documents(spark, texts), templates_df, threshold=0.6), expected
    )


def test_scans_full_licences_headers_notices_and_edge_cases(spark):
    rng = random.Random(2)
    header = textwrap.indent(textwrap.fill(get_longest_template("GPL-3.0"), 50), "# ")
    mit = get_longest_template("MIT").replace("AUTHORS", "MAKERS")
    cases = {
        f"MIT Licence\n\nCopyright (c) 2020 A. Nybody\n\n{mit}": ["MIT"],
        get_longest_template("BSD-2-Clause"): ["BSD-2-Clause"],
        get_longest_template("BSD-3-Clause").upper(): ["BSD-3-Clause"],
        f"#!/bin/sh\n#\n{header}\n#\n{random_text(rng, 300)}": ["GPL-3.0"],
        f"{random_text(rng, 100_000)}\n*Licenced under CC BY-NC-SA 4.0*": [
            "CC-BY-NC-SA-4.0"
        ],
        f"© 2021 Nobody Ltd. All rights reserved.\n{random_text(rng, 40)}\nLicensed under CC BY 4.0.": [
            "CC-BY-4.0",
            "LicenseRef-All-Rights-Reserved",
        ],
        "They argued about whether the MIT License suits all software.": [],
    }
    docs_df, texts = make_edge_case_corpus(spark, list(cases))
    actual = collect_by_doc_id(scan_licences(docs_df))
    assert {i: row["licences"] for i, row in actual.items()} == {
        i: cases.get(text, []) for i, text in texts.items()
    }
    assert 0.9 < actual[0]["dice"] < 1 and actual[5]["licence"] == "CC-BY-4.0"
    assert actual[-1] == {"doc_id": -1, "licence": None, "dice": None, "licences": []}


def test_matches_multi_paragraph_and_inline_licences(spark):
    rng = random.Random(3)
    body = random_text(rng, 600)
    notice = "Released under the MIT License."
    bsd2, bsd3 = (get_longest_template(f"BSD-{clauses}-Clause") for clauses in (2, 3))

    def add_paragraph_breaks(text):
        return text.replace(".\n", ".\n\n").replace(":\n", ":\n\n")

    cases = {
        f"{add_paragraph_breaks(bsd2)}\n\n{body}": ["BSD-2-Clause"],
        f"{body}\n\n{add_paragraph_breaks(bsd3)}\n\n{body}": ["BSD-3-Clause"],
        f"{body}\n{textwrap.indent(bsd3, '# ')}\n{body}": ["BSD-3-Clause"],
        f"{body}. {' '.join(bsd2.split())} {body}": ["BSD-2-Clause"],
        f"This small tool is fast. {notice}": ["MIT"],
        f"{body}. Licensed under\nthe ISC License. {notice} {body}": ["ISC", "MIT"],
        f"{body}\n{notice}\n{body}. {notice}": ["MIT", "MIT"],
        f"{body}. They argued about whether the MIT License suits all software. {body}": [],
    }
    result_df = match_licences(documents(spark, list(cases))).select(
        "doc_id", "licence", "dice"
    )
    expected = [
        (i, name, 1.0) for i, names in enumerate(cases.values()) for name in names
    ]
    assert_rows(result_df, expected)


def test_pruning_preserves_matching_sentence_spans(spark):
    rng = random.Random(4)
    template_words = random_text(rng, 14).split()
    template_bigrams = set(pairwise(template_words))
    texts = []
    expected = set()
    for doc_id in range(200):
        altered = [
            word if rng.random() < 0.85 else "x " * rng.randint(1, 200)
            for word in template_words
        ]
        words = [
            random_text(rng, 3),
            *altered,
            random_text(rng, 3),
            random_text(rng, 200),
        ]
        boundaries = [0, *sorted(rng.sample(range(1, len(words)), 10)), len(words)]
        sentences = [
            " ".join(words[start:stop]) for start, stop in pairwise(boundaries)
        ]
        texts.append(
            "".join(
                sentence + rng.choice([". ", "\n", "\n\n"]) for sentence in sentences
            )
        )
        for start, stop in combinations(boundaries, 2):
            span_bigrams = set(pairwise(" ".join(words[start:stop]).split()))
            if 5 * len(span_bigrams & template_bigrams) >= 2 * (
                len(span_bigrams) + len(template_bigrams)
            ):
                expected.add(doc_id)
    templates_df = create_literal_df(
        spark, [("L", " ".join(template_words))], "licence string, text string"
    )
    actual = collect_by_doc_id(scan_licences(documents(spark, texts), templates_df))
    assert 30 < len(expected) < 170
    assert {i for i, row in actual.items() if row["licences"]} == expected
