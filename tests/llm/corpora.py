"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from pointcount.runtime.session import create_literal_df
from tests.builders import read_rows

_SYLLABLES = "ba de fi go ku la me ni or pu ré sa ti un vo wü".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key shard score kept count position label kind a x ids digest host _salt".split()
)


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate random text in which repeated phrases are very unlikely."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Sequence[str | None]
):
    """Create a DataFrame of ``doc_id`` and ``text``; a sequence is assigned IDs from 0."""
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return create_literal_df(spark, rows, "doc_id long, text string")


def make_edge_case_corpus(
    spark: SparkSession, texts: Sequence[str]
) -> tuple[DataFrame, dict[int, str]]:
    """Build a corpus of ``texts`` plus edge-case rows and conflicting column names.

    Return the DataFrame and the expected text for each ``doc_id`` after null handling and
    deduplication.
    """
    base_docs = dict(enumerate(texts))
    edge_case_docs = {-(2**63): "", 2**63 - 1: " \t\n", -2: "?!", -3: "\x00 😀 Ω"}
    rows = [
        *base_docs.items(),
        *edge_case_docs.items(),
        (-1, None),
        (None, texts[0]),
        (0, texts[0]),
        (-4, "first of two"),
        (-4, "second of two"),
    ]
    df = create_literal_df(spark, rows, "doc_id long, text string")
    extra_cols = [f"CAST(NULL AS STRING) AS {name}" for name in CONFLICTING_COLUMNS]
    expected_docs = {**base_docs, **edge_case_docs, -1: "", -4: "second of two"}
    return df.selectExpr("*", *extra_cols, "1 AS `a.b`"), expected_docs


def read_sample_texts(data_dir: str) -> dict[int, str]:
    """Read the document texts in a data folder, keyed by ``doc_id``."""
    return {
        row["doc_id"]: row["text"] or "" for row in read_rows(data_dir, "documents")
    }


def sha256(content: str | bytes) -> str:
    """Return the SHA-256 digest as lowercase hex."""
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the key is unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
