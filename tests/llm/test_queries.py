"""Test the corpus queries on sample and empty inputs, and the pipeline that chains them."""

import random
import zlib

import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from pointcount.llm import queries
from pointcount.runtime.scratch import materialize
from tests.builders import read_rows, write_rows
from tests.comparing import assert_matches_sql
from tests.llm.corpora import collect_by_doc_id, random_text, make_edge_case_corpus

TABLES = {
    "documents": "doc_id long, text string, lang string, source string",
    "labels": "doc_id long, toxic int, quality int",
    "benchmark": "item_id long, text string",
}

COLUMNS = {
    queries.repeated_passages: "n_bytes long, n_removed long, n_spans long, kept_sha256 string",
    queries.personal_data: (
        "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    ),
    queries.quality_scores: (
        "held_out boolean, score double, predicted int, text_score double,"
        " host_posterior double, path_posterior double"
    ),
    queries.licences: "licence string, dice double, licences string",
    queries.contamination: (
        "n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"
    ),
    queries.exact_duplicates: "keep_id long, group_size long, kept boolean, text_sha256 string",
    queries.language_model_scores: (
        "held_out boolean, n_tokens long, n_known long, train_tokens long,"
        " base_score double, score double, perplexity double"
    ),
    queries.near_duplicates: "class_id long, class_size long, kept boolean",
    queries.token_round_trip: "n_tokens long, ids_sha256 string, decoded_sha256 string",
    queries.toxicity_scores: "held_out boolean, score double, predicted int",
    corpus_pipeline.run: "n_tokens long, ids array<int>, decoded string",
}


def make_data_folder(root, **tables):
    for name, ddl in TABLES.items():
        schema = StructType.fromDDL(ddl)
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        write_rows(root / f"{name}.parquet", rows, schema)
    return str(root)


@pytest.mark.parametrize("query", COLUMNS)
def test_empty_input_returns_expected_schema(spark, tmp_path, query):
    result_df = query(spark, make_data_folder(tmp_path))
    expected = StructType.fromDDL(f"doc_id long, {COLUMNS[query]}")
    assert (
        result_df.schema.simpleString() == expected.simpleString()
        and result_df.collect() == []
    )


@pytest.mark.parametrize("name", ["contamination", "exact_duplicates"])
def test_query_matches_reference_sql(spark, sample_data, name):
    result_df = getattr(queries, name)(spark, sample_data)
    assert_matches_sql(result_df, sample_data, queries.expected_sql(name))


@pytest.mark.parametrize(
    ("query", "label", "accuracy"),
    [
        (queries.quality_scores, "quality", 0.98),
        (queries.toxicity_scores, "toxic", 0.93),
    ],
)
def test_held_out_accuracy(spark, sample_data, query, label, accuracy):
    actual = collect_by_doc_id(query(spark, sample_data))
    assert actual.keys() == {
        row["doc_id"] for row in read_rows(sample_data, "documents")
    }
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % i) % 4 == 2) for i, row in actual.items()
    )
    labelled = [
        (actual[row["doc_id"]], row[label]) for row in read_rows(sample_data, "labels")
    ]
    is_correct = [
        row["predicted"] == true_label
        for row, true_label in labelled
        if row["held_out"]
    ]
    assert sum(is_correct) >= accuracy * len(is_correct)


def test_filter_stages_drop_expected_rows_and_preserve_schema(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [random_text(rng, 80) for _ in range(100)]
    benchmark_text = random_text(rng, 15)
    # The insult is synthetic test data.
    toxic_texts = [f"{random_text(rng, 40)} blockhead" for _ in range(30)]
    injected_texts = [
        clean_texts[1].replace("a", "A"),
        f"{clean_texts[2]} and more",
        f"{random_text(rng, 60)} {benchmark_text}",
    ]
    docs_df, texts = make_edge_case_corpus(
        spark, [*clean_texts, *toxic_texts, *injected_texts]
    )
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(5, 125)]
    data_dir = make_data_folder(
        tmp_path,
        documents=texts.items(),
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    *filters, (_, tokenize) = corpus_pipeline.STAGES
    dropped_by_stage = [range(100, 130), {1, -(2**63)}, {131}, {132}]
    remaining_ids = set(texts)
    for (name, stage), dropped_ids in zip(filters, dropped_by_stage, strict=True):
        input_dtypes = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        remaining_ids -= set(dropped_ids)
        assert (
            docs_df.dtypes == input_dtypes
            and collect_by_doc_id(docs_df).keys() == remaining_ids
        )
    assert collect_by_doc_id(tokenize(spark, docs_df, data_dir)).keys() == remaining_ids
