"""Licence detection using the Dice coefficient of word bigrams against licence templates.

A licence may span a whole file, a header paragraph, a single footer line, or any run of consecutive
sentences and lines, so every document is matched at all four scopes. A passage and a template with
``a`` and ``b`` distinct bigrams have the coefficient ``2 * shared / (a + b)``. Reaching a threshold
``t`` requires an overlap of at least ``t / (2 - t)`` of the larger set. This bound prunes templates
and runs without losing matches.

Only built-in Spark functions are used, and document text is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcount.llm.corpus import select_document_texts, join_by_id
from pointcount.llm.expressions import let
from pointcount.llm.licence_templates import TEMPLATES
from pointcount.operators import join_lookup
from pointcount.runtime.scratch import materialize
from pointcount.runtime.session import create_literal_df

THRESHOLD = 0.8

# Copyright lines vary between copies. Match only the first sentence to preserve the rest of the line.
_COPYRIGHT_PATTERN = r"(?m)^[^\p{L}\p{N}\n]{0,8}(?:copyright|\(c\)|©)(?: \(c\)| ©)? \d{4}[^\n]{0,80}?(?:\. |$)"
_PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*+\n"
_SENTENCE_END = r"[.!?:;](?![\p{L}\p{N}])|[…。！？]"
_ROUNDING_TOLERANCE = 1e-9


def built_in_templates(spark: SparkSession) -> DataFrame:
    """Return notices and short texts of common licences as ``licence`` and ``text`` columns."""
    return create_literal_df(spark, TEMPLATES, "licence string, text string")


def _normalise_text(text: Column) -> Column:
    """Lowercase the text, strip copyright notices and standardise the spelling of "license"."""
    return F.replace(
        F.regexp_replace(F.lower(text), _COPYRIGHT_PATTERN, ""),
        F.lit("licenc"),
        F.lit("licens"),
    )


def _extract_words(normalised: Column) -> Column:
    return F.regexp_extract_all(normalised, F.lit(r"[\p{L}\p{N}]+"), 0)


def _pairs(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return F.transform(next_words, lambda word, i: F.xxhash64(F.get(words, i), word))


def _hash_bigrams(normalised: Column) -> Column:
    """Return the distinct word bigram hashes, ignoring punctuation, markup and whitespace."""
    return F.array_distinct(let(_extract_words(normalised), _pairs))


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    # Exploding a single-element array stops the optimiser from inlining the expression at each use.
    return df.withColumn(name, F.explode(F.array(value)))


def _split_passages(texts: DataFrame) -> DataFrame:
    """Return each text, paragraph and line once, with its ``scope`` and zero-based ``number``."""

    def split_by_scope(text: Column) -> Column:
        paragraphs = F.split(text, _PARAGRAPH_END)
        splits = {
            "text": F.array(text),
            "paragraph": paragraphs,
            "line": F.split(text, "\n"),
        }
        scopes = [
            F.struct(F.lit(k).alias("scope"), v.alias("parts"))
            for k, v in splits.items()
        ]
        return F.filter(
            F.array(*scopes), lambda scope, i: (i == 0) | (F.size(scope.parts) > 1)
        )

    by_scope = texts.select(
        "doc_id", F.inline(let(_normalise_text(F.col("text")), split_by_scope))
    )
    passages = by_scope.select(
        "doc_id", "scope", F.posexplode("parts").alias("number", "passage")
    )
    return passages.filter(
        (F.col("scope") != "paragraph") | F.col("passage").contains("\n")
    )


def _split_sentences(normalised: Column) -> Column:
    """Split on sentence ends and line breaks into ``(words, paragraph, line)`` structs."""

    def split_paragraph(paragraph: Column, para_idx: Column) -> Column:
        def split_line(line: Column, line_idx: Column) -> Column:
            location = para_idx.alias("paragraph"), F.array(para_idx, line_idx).alias(
                "line"
            )
            parts = F.split(line, _SENTENCE_END)
            return F.transform(
                parts,
                lambda part: F.struct(_extract_words(part).alias("words"), *location),
            )

        return F.flatten(F.transform(F.split(paragraph, "\n"), split_line))

    sentences = F.flatten(
        F.transform(F.split(normalised, _PARAGRAPH_END), split_paragraph)
    )
    return F.filter(sentences, lambda sentence: F.size(sentence.words) > 0)


def _index_texts(texts: DataFrame, vocabulary: list[int]) -> DataFrame:
    """Add ``sentences`` and bigram ``pairs``, keeping only texts with ``hits`` in the vocabulary.

    ``owners`` maps each word to its sentence index, and ``edges`` holds the sentence boundaries as
    word offsets.
    """
    df = _with_column_evaluated_once(
        texts, "sentences", _split_sentences(_normalise_text(F.col("text")))
    )
    words = F.transform("sentences", lambda sentence: sentence.words)
    df = _with_column_evaluated_once(df, "pairs", let(F.flatten(words), _pairs))
    hits = F.array_distinct(F.filter("pairs", lambda bigram: bigram.isin(vocabulary)))
    df = _with_column_evaluated_once(df, "hits", hits).filter(F.size("hits") > 0)
    nested_ids = F.transform(
        words, lambda sentence, i: F.array_repeat(i, F.size(sentence))
    )
    df = _with_column_evaluated_once(df, "owners", F.flatten(nested_ids))
    sentence_ids = F.col("owners")
    positions = F.sequence(F.lit(0), F.size(sentence_ids))
    offsets = F.filter(
        positions,
        lambda i: ~F.get(sentence_ids, i).eqNullSafe(F.get(sentence_ids, i - 1)),
    )
    return _with_column_evaluated_once(df, "edges", offsets)


def _is_whole_passage(first: Column, last: Column) -> Column:
    """Check whether a run of ``sentences`` is exactly one whole text, paragraph or line."""

    def in_same_passage(scope: str, i: Column, j: Column) -> Column:
        return F.get("sentences", i)[scope].eqNullSafe(F.get("sentences", j)[scope])

    is_whole = (first == 0) & (last == F.size("sentences") - 1)
    for scope in ("paragraph", "line"):
        is_partial = in_same_passage(scope, first - 1, first) | in_same_passage(
            scope, last, last + 1
        )
        is_whole |= in_same_passage(scope, first, last) & ~is_partial
    return is_whole


def _find_candidate_runs(
    texts: DataFrame, template_index: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``bigrams`` of each sentence run (``number`` to ``last``) that may be a licence.

    A run is pruned if too few of its bigrams occur in the templates. It is also pruned if its first
    sentence contributes no template bigram or its last contributes no new one, since a shorter run
    then scores at least as well.
    """
    vocabulary, max_template_size = template_index.agg(
        F.collect_set("bigram"), F.max("b")
    ).first()
    min_hit_ratio = threshold / (2 - threshold) * (1 - _ROUNDING_TOLERANCE)
    max_misses = (max_template_size or 0) * (1 / min_hit_ratio - 1)
    text_bigrams, hits, sentence_ids, offsets = map(
        F.col, ("pairs", "hits", "owners", "edges")
    )

    def may_match(run: Column) -> Column:
        return F.size(F.array_intersect(run.bigrams, hits)) >= min_hit_ratio * F.size(
            run.bigrams
        )

    def find_runs_from(sentence: Column, first: Column) -> Column:
        start = offsets[first]

        def get_window(size: Column) -> Column:
            return F.slice(text_bigrams, start + 1, size)

        def limit_window_size(acc: Column, size: Column) -> Column:
            exceeds_max_misses = (
                F.size(F.array_except(get_window(size), hits)) > max_misses
            )
            return F.when((size < acc) & exceeds_max_misses, size).otherwise(acc)

        def find_run_ends(window: Column) -> Column:
            window_hits = F.array_intersect(window, hits)
            return F.transform(
                window_hits,
                lambda hit: sentence_ids[start + F.array_position(window, hit)],
            )

        def build_run(last: Column) -> Column:
            bigrams = F.array_distinct(get_window(offsets[last + 1] - start - 1)).alias(
                "bigrams"
            )
            is_whole = _is_whole_passage(first, last).alias("is_whole")
            return F.struct(
                first.alias("number"), last.alias("last"), is_whole, bigrams
            )

        window_sizes = F.array(*(F.lit(2**power) for power in range(7, 31)))
        lookahead = F.aggregate(
            window_sizes, F.size(text_bigrams) - start, limit_window_size
        )
        runs = F.transform(
            F.array_distinct(let(get_window(lookahead), find_run_ends)), build_run
        )
        sentence_has_hit = F.arrays_overlap(get_window(F.size(sentence.words)), hits)
        return F.when(sentence_has_hit, F.filter(runs, may_match)).otherwise(F.array())

    runs = F.inline(F.flatten(F.transform("sentences", find_runs_from)))
    return _index_texts(texts, vocabulary).select(
        "doc_id", F.lit("run").alias("scope"), runs
    )


def _resolve_overlaps(matches: DataFrame, threshold: float) -> DataFrame:
    """Among overlapping runs, keep the one with the most shared bigrams above its required minimum.

    This is needed because part of one licence often resembles another. Runs already reported by
    another scope are also dropped.
    """

    def append_if_disjoint(acc: Column, run: Column) -> Column:
        overlaps = F.exists(
            acc, lambda x: (x.number <= run.last) & (run.number <= x.last)
        )
        return F.when(overlaps, acc).otherwise(F.array_append(acc, run))

    def select_disjoint(ranked: Column) -> Column:
        return F.aggregate(ranked, F.slice(ranked, 1, 0), append_if_disjoint)

    negated_margin = F.round(F.col("shared") * (threshold / F.col("dice") - 1), 9)
    fields = ["number", "licence", "dice", "shared"]
    match = F.struct(
        negated_margin, F.col("last") - F.col("number"), *fields, "last", "is_whole"
    )
    passage_key = F.when(F.col("scope") != "run", F.col("number")).alias("alone")
    grouped = matches.groupBy("doc_id", "scope", passage_key).agg(
        F.collect_list(match).alias("rivals")
    )
    selected = grouped.select(
        "doc_id", "scope", F.inline(let(F.sort_array("rivals"), select_disjoint))
    )
    return selected.filter(~F.col("is_whole").eqNullSafe(True)).select(
        "doc_id", "scope", *fields
    )


def _explode_bigrams(df: DataFrame, size_col: str) -> DataFrame:
    return df.withColumn(size_col, F.size("bigrams")).withColumn(
        "bigram", F.explode("bigrams")
    )


def match_licences(
    docs: DataFrame, templates: DataFrame | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """Find the best-matching ``licence`` for each passage that reaches ``threshold``.

    Returns ``doc_id``, ``scope``, ``number``, ``licence``, ``dice`` and the ``shared`` bigram count.
    ``templates`` has ``licence`` and ``text`` columns, with any number of variants per licence.
    Templates with a null or fewer than two words never match. Ties go to the licence that sorts
    first. A run is numbered by its first sentence, and returned runs never overlap.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, got {threshold}"
        )
    variants = (
        built_in_templates(docs.sparkSession) if templates is None else templates
    ).select("licence", "text")
    with_ids = (
        variants.dropna()
        .distinct()
        .withColumn("template", F.xxhash64("licence", "text"))
    )
    with_bigrams = _with_column_evaluated_once(
        with_ids, "bigrams", _hash_bigrams(_normalise_text(F.col("text")))
    )
    template_index = _explode_bigrams(with_bigrams, "b")
    template_index = materialize(
        template_index.select("bigram", "template", "licence", "b"), "licence-templates"
    )

    texts = select_document_texts(docs)
    passage_cols = ["doc_id", "scope", "number", "last", "is_whole"]
    passages = _with_column_evaluated_once(
        _split_passages(texts), "bigrams", _hash_bigrams(F.col("passage"))
    )
    runs = _find_candidate_runs(texts, template_index, threshold)
    bigrams = _explode_bigrams(
        passages.unionByName(runs, allowMissingColumns=True), "a"
    )
    min_shared = threshold * (F.col("a") + F.col("b")) / 2 - _ROUNDING_TOLERANCE
    matches = (
        join_lookup(
            bigrams.select(*passage_cols, "a", "bigram"),
            template_index,
            ["bigram"],
            "doc_id",
        )
        .filter(F.least("a", "b") >= min_shared)
        .groupBy(*passage_cols, "a", "template", "licence", "b")
        .agg(F.count("*").alias("shared"))
        .filter(F.col("shared") >= min_shared)
        .withColumn("dice", 2 * F.col("shared") / (F.col("a") + F.col("b")))
    )
    sort_key = F.struct(-F.col("dice"), "licence", -F.col("shared"))
    best = F.min_by(F.struct("licence", "dice", "shared"), sort_key).alias("best")
    return _resolve_overlaps(
        matches.groupBy(*passage_cols).agg(best).select(*passage_cols, "best.*"),
        threshold,
    )


def scan_licences(
    docs: DataFrame, templates: DataFrame | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each document's primary ``licence``, its ``dice`` score and all ``licences``, sorted.

    The primary licence is the match with the most shared bigrams, then the highest Dice score.
    Unmatched documents, including empty and null ones, get nulls and an empty ``licences`` array.
    Long texts are scanned in full. See ``corpus`` for how other edge cases are handled.
    """
    sort_key = F.struct(-F.col("shared"), -F.col("dice"), "licence")
    doc_licences = (
        match_licences(docs, templates, threshold)
        .groupBy("doc_id")
        .agg(
            F.min_by(F.struct("licence", "dice"), sort_key).alias("main"),
            F.sort_array(F.collect_set("licence")).alias("licences"),
        )
    )
    all_docs = join_by_id(
        select_document_texts(docs).select("doc_id"), doc_licences, "left"
    )
    return all_docs.select(
        "doc_id", "main.*", F.coalesce("licences", F.array()).alias("licences")
    )
