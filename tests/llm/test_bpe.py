"""Test the prefix-based BPE encoder against the merge-based ``tokenizers`` implementation."""

import json
import os
import random
from array import array

import pytest
from tokenizers import Tokenizer

from pointcount.llm import bpe, queries
from pointcount.runtime.session import create_literal_df
from tests.comparing import assert_rows
from tests.llm.corpora import (
    random_text,
    read_sample_texts,
    sha256,
    make_edge_case_corpus,
)

EDGE_CASE_TEXTS = [
    "It's 2024: they'RE can't-do!!! x'd''s",
    "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|> </w>",
    "ΟΔΟΣ İstanbul ǅ é ́x ﬁ ½² ẞ",
    "tab\tbell\x07 \x1c\x1f\x7f no\xa0break next\x85line​zero᠎",
    "漢字かな 한국어 한 👩‍👩‍👧 \U000e0041\U00031350",
    *(char * count for char in "a!." for count in (2, 3, 7, 33, 1000)),
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(json.dumps(bpe.read_vocabulary()))


def test_encoder_matches_reference_on_vocabulary_and_random_words(library):
    rng = random.Random(1)
    encoder = bpe.Encoder(bpe.read_vocabulary())
    tokens = [token.removesuffix("</w>") for token in sorted(library.get_vocab())]
    samples = tokens + ["".join(rng.choices(tokens, k=3)) for _ in range(10_000)]
    for alphabet in (
        "ab",
        "aho",
        "!.?",
        "'st1-",
        "lo😂❤",
        [chr(code) for code in range(33, 256)],
    ):
        samples += [
            "".join(rng.choices(alphabet, k=rng.randint(1, 30))) for _ in range(2000)
        ]
    for sample in samples:
        expected = library.encode(sample, add_special_tokens=False).ids
        assert array("i", encoder.encode_run(sample)).tolist() == expected, sample


def test_round_trip_handles_edge_cases_and_long_texts(spark, library):
    long_text = random_text(random.Random(2), 50_000)
    df, texts = make_edge_case_corpus(
        spark, [*EDGE_CASE_TEXTS, long_text, long_text.replace(" ", "")]
    )
    ids = {
        doc_id: library.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, ids[doc_id], library.decode(ids[doc_id], skip_special_tokens=False))
        for doc_id in ids
    ]
    assert_rows(bpe.decode(bpe.encode(df)), expected)
    assert_rows(bpe.round_trip(df), expected)


def test_decode_skips_invalid_token_ids(spark):
    rows = [([320, None, -5, 10**6, 49407], "old"), (None, "old"), ([], None)]
    decoded = bpe.decode(
        create_literal_df(spark, rows, "ids array<long>, decoded string")
    )
    assert_rows(decoded.select("decoded"), [("a</w> <|endoftext|>",), ("",), ("",)])


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError, match="word ends"):
        bpe.read_vocabulary(
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )


def test_round_trip_matches_reference_on_sample_corpus(spark, sample_data, library):
    expected = []
    for doc_id, text in read_sample_texts(sample_data).items():
        ids = library.encode(text, add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert_rows(queries.token_round_trip(spark, sample_data), expected)
