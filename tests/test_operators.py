"""Tests for the generic DataFrame operators, using small synthetic datasets."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pointcount import operators as op
from pointcount.runtime.session import changed_settings, create_literal_df
from tests.comparing import assert_rows, collect_rows


def test_merge_aliases_takes_first_non_null_value(spark):
    df = create_literal_df(spark, [(1, 2), (None, 2), (None, None)], "new int, old int")
    merged_df = op.merge_aliases(df, "code", ["new", "old"])
    assert merged_df.columns == ["code"]
    assert collect_rows(merged_df) == [(1,), (2,), (None,)]
    assert op.merge_aliases(df.drop("new"), "code", ["new", "old"]).columns == ["code"]
    assert op.merge_aliases(df, "code", ["other"]).columns == ["new", "old"]


def test_conform_casts_reorders_and_keeps_extra_columns(spark):
    source_schema = "`a.note` string, flag string, year double"
    source_df = create_literal_df(spark, [("x", "1.0", 2020.0)], source_schema)
    target_schema = StructType.fromDDL("year int, site string, flag boolean")
    conformed_df = op.conform(source_df, target_schema)
    assert conformed_df.columns == ["year", "site", "flag", "a.note"]
    assert conformed_df.schema.fields[:3] == target_schema.fields
    assert collect_rows(conformed_df) == [(2020, None, True, "x")]


def test_union_sheets_matches_columns_by_name_and_keeps_duplicates(spark):
    first_df = create_literal_df(spark, [(1, "a"), (1, "a")], "n int, s string")
    second_df = create_literal_df(spark, [(True, 2)], "f boolean, n int")
    expected = [(1, "a", None), (1, "a", None), (2, None, True)]
    assert_rows(op.union_sheets([first_df, second_df]), expected)


def test_blank_text_is_stripped_but_not_filled(spark):
    df = create_literal_df(spark, [("\tMale",), ("  ",), (None,)], "sex string")
    cleaned_df = op.fill_category(
        op.strip_text(df, ["sex", "absent"]), ["sex", "absent"], "?"
    )
    assert collect_rows(cleaned_df) == [("Male",), ("",), ("?",)]


def test_filter_in(spark):
    df = create_literal_df(spark, [("a",), ("b",), (None,)], "x string")
    assert collect_rows(op.filter_in(df, "x", None)) == [("a",), ("b",)]
    assert collect_rows(op.filter_in(df, "x", ["a", "a", None])) == [("a",)]
    assert collect_rows(op.filter_in(df, "x", [])) == []
    with pytest.raises(TypeError):
        op.filter_in(df, "x", "ab")


def test_duplicate_counts_exclude_first_occurrence_and_treat_nulls_as_equal(spark):
    df = create_literal_df(
        spark, [("a", None)] * 3 + [("a", 1), ("b", 1)], "g string, x int"
    )
    assert op.drop_exact_duplicates(df).count() == 3
    assert_rows(op.count_duplicates(df), [(5, 2, 3)])
    assert_rows(op.count_duplicates(df, ["g"]), [("a", 4, 2, 2), ("b", 1, 0, 1)])
    assert_rows(op.count_duplicates(df.limit(0)), [(0, 0, 0)])


def test_hash_based_deduplication_matches_full_row_comparison(spark):
    strings = [None, "", "a", "aa"]
    numbers = [None, 0.0, -0.0, math.nan, 1.0]
    df = create_literal_df(
        spark,
        [*itertools.product(strings, strings, numbers, numbers)] * 2,
        "a string, `b.c` string, x double, y double",
    )
    expected = collect_rows(op.drop_exact_duplicates(df).select("a"))
    assert len(expected) == 4**4
    assert_rows(op.select_from_distinct(df, ["a"]), expected)


def test_range_partitioned_deduplication_matches_default_deduplication(spark):
    strings = [None, "", "a"]
    numbers = [None, 0.0, -0.0, math.nan, 1.0]
    rows = [*itertools.product(strings, strings, numbers)] * 2
    df = create_literal_df(spark, rows, "a string, `b.c` string, x double")
    expected = collect_rows(
        op.drop_exact_duplicates(df).selectExpr("a", "`b.c`", "string(x)")
    )
    clustered_df = op.drop_exact_duplicates(df, ["b.c"])
    assert clustered_df.columns == df.columns and len(expected) == 3 * 3 * 4
    assert_rows(clustered_df.selectExpr("a", "`b.c`", "string(x)"), expected)


def test_range_partitions_stay_balanced_with_skewed_keys_and_many_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(op.duplicates, "ROWS_PER_RANGE", 1000)
    df = spark.range(100_000).selectExpr(
        "least(id, 50) AS unit", "least(id, 9999) AS x"
    )
    partition_sizes = (
        op.drop_exact_duplicates(df, ["unit"]).rdd.glom().map(len).collect()
    )
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) < 1500


def test_enrich_joins_on_exact_key_and_keeps_unmatched_rows(spark):
    df = create_literal_df(
        spark, enumerate(["OAKS", "OAKS ", "oaks", None]), "i int, code string"
    )
    lookup_df = create_literal_df(
        spark, [("OAKS", "The Oaks")], "code string, name string"
    )
    expected = [
        (0, "OAKS", "The Oaks"),
        (1, "OAKS ", None),
        (2, "oaks", None),
        (3, None, None),
    ]
    assert_rows(op.enrich(df, lookup_df, "code"), expected)


def test_category_alignment_and_ordering(spark):
    counts_df = create_literal_df(
        spark, [("a", 1), ("other", 2), ("c", 3)], "x string, n int"
    )
    order = ["c", "b", "a"]
    with_absent_df = op.align_categories(counts_df, "x", order, keep_absent=True)
    assert collect_rows(with_absent_df) == [(1, "c", 3), (2, "b", None), (3, "a", 1)]
    without_absent_df = op.align_categories(counts_df, "x", order, keep_absent=False)
    assert collect_rows(without_absent_df) == [(1, "c", 3), (3, "a", 1)]
    assert collect_rows(op.order_by_category(counts_df, "x", order)) == [
        ("c", 3),
        ("a", 1),
        ("other", 2),
    ]


@pytest.fixture(params=["plain", "tallied"])
def readings(spark, request):
    rows = [("a", "u", True, 1.0)] * 3 + [
        ("a", "v", False, 5.0),
        ("a", None, None, math.nan),
    ]
    df = create_literal_df(
        spark,
        [*rows, (None, "u", None, None)],
        "g string, k string, flag boolean, x double",
    )
    return df if request.param == "plain" else op.tally(df, df.columns)


def test_count_aggregations(readings):
    assert_rows(op.count_by(readings, ["g"]), [("a", 5), (None, 1)])
    assert_rows(op.count_by(readings, ["g"], keep_null_keys=False), [("a", 5)])
    assert_rows(
        op.distinct_by(readings, ["g"], {"ks": "k"}), [("a", 5, 2), (None, 1, 1)]
    )
    assert collect_rows(op.distinct_values(readings, "k")) == [("u",), ("v",)]
    assert_rows(
        op.crosstab(readings, ["g"], "k", ["u", "w"]), [("a", 3, 0), (None, 1, 0)]
    )


def test_null_flags_are_included_in_totals_but_excluded_from_rates(readings):
    assert_rows(
        op.flag_counts(readings, ["g"], {"n": "flag"}), [("a", 3, 5), (None, 0, 1)]
    )
    assert_rows(
        op.flag_rates(readings, ["g"], {"pct": "flag"}), [("a", 75.0), (None, None)]
    )


def test_nan_is_treated_as_missing(readings):
    summary_df = op.numeric_summary(readings, ["g"], {"x": "x"})
    assert_rows(summary_df, [("a", 2.0, 1.0, 5.0), (None, None, None, None)])
    assert_rows(op.histogram(readings, "x", [], 5), [(0.0, 5.0, 3), (5.0, 10.0, 1)])
    assert_rows(op.audit_ranges(readings, {"x": (2, 5)}), [(6, 3)])


def test_most_frequent_truncates_ties_and_sorts_by_ascending_count(spark):
    df = create_literal_df(
        spark, [(x,) for x in [*"dddbbccaa", *[None] * 9]], "x string"
    )
    assert_rows(op.most_frequent(df, "x", 3), [(1, "a", 2), (2, "b", 2), (3, "d", 3)])


def test_top_rows_overall_and_per_group(spark):
    df = create_literal_df(
        spark, [("a", 3), ("a", 1), ("a", 2), (None, 9)], "g string, x int"
    )
    assert collect_rows(op.top_k(df, [F.desc("x")], 2)) == [(None, 9), ("a", 3)]
    assert_rows(
        op.top_n_per_group(df, ["g"], ["x"], 2),
        [("a", 1, 1), ("a", 2, 2), (None, 9, 1)],
    )


def test_row_numbering_across_partitions_matches_full_sort(spark):
    rng = random.Random(0)
    words = {
        "".join(rng.choices("abé\U0001f426", k=rng.randint(0, 4))) for _ in range(200)
    }
    rows = [(rng.choice("xy"), rng.randint(1, 3), word) for word in words]
    df = create_literal_df(spark, rows, "g string, n int, word string")
    numbered_df = op.number_rows(df.repartition(3), ["n", "word"], by=["g"])
    expected = [
        (*row, row_number)
        for group in "xy"
        for row_number, row in enumerate(
            sorted(r for r in rows if r[0] == group), start=1
        )
    ]
    assert_rows(numbered_df, expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_key(spark, how):
    skewed_df = spark.range(3000).selectExpr(
        "nullif(if(id % 2 = 0, 0, id % 50), 7) AS key", "id"
    )
    lookup_df = spark.range(60).selectExpr("id % 30 AS key", "id AS name")
    expected_df = skewed_df.join(lookup_df, "key", how)
    assert_rows(
        op.salted_join(skewed_df, lookup_df, ["key"], "id", how),
        collect_rows(expected_df),
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with changed_settings(spark, shuffle_join_conf):
        hot_key_df = op.salted_join(skewed_df, lookup_df, ["key"], "id", how).filter(
            "key = 0"
        )
        assert hot_key_df.select(F.spark_partition_id()).distinct().count() > 3
