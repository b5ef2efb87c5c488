"""Detect personal data (PII) using regular expressions and bootstrapped context patterns.

Well-formed addresses and numbers are the seeds. The words before and after each identifier define
context *patterns*, which form a bipartite graph with the identifiers. Each iteration scores a
pattern by the fraction of its identifiers known to be of one kind, and trusted patterns propagate
their score to their other identifiers. For example, "call me on" is learned from international
phone numbers and then matches a local one, which may in turn support another pattern (Agichtein
and Gravano, "Snowball", 2000). Confidence decays with each hop from the seeds, which prevents
semantic drift. Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointcount.llm.corpus import select_document_texts, join_by_id
from pointcount.operators import salted_join
from pointcount.runtime.scratch import Workspace, materialize, scratch_space

STEPS = 3
MIN_CONFIDENCE = 0.7
MIN_SUPPORT = 5

# Seed regexes. The lookbehinds and possessive quantifiers do not change the matches, but keep
# matching linear in time and avoid stack overflows on very long character runs.
SEED_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = list(SEED_PATTERNS)

# A candidate identifier is a token with a digit or an at sign, plus any trailing digit groups.
_AT_SIGN_PATTERN = r"@|\[at\]|\(at\)"
_CANDIDATE_PATTERN = (
    rf"(?<![\w.%+/-])(?:\([0-9]++\) ?)?[A-Za-z_.%+/-]*+(?:[0-9]|{_AT_SIGN_PATTERN})"
    rf"(?:[.%+/-]*+(?:\w++|{_AT_SIGN_PATTERN})|(?<=[0-9]) [0-9])*+"
)
_CANDIDATE_KIND = len(KINDS)
_MIN_IDENTIFIER_LENGTH = 6
_CONTEXT_CHARACTERS = 80


def _passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    reversed_digits = F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), 0)
    return (
        F.aggregate(
            F.transform(reversed_digits, luhn_term), F.lit(0), lambda acc, x: acc + x
        )
        % 10
        == 0
    )


def _is_valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    checks = {
        "email": F.lit(True),
        "ip": F.forall(
            F.split(value, r"\."), lambda octet: octet.cast("double") <= 255
        ),
        "card": F.length(digits).between(16, 19) & _passes_luhn(digits),
        "phone": F.length(digits).between(8, 15),
    }
    is_valid = F.when(
        kind == _CANDIDATE_KIND, F.length(value) >= _MIN_IDENTIFIER_LENGTH
    )
    for name, check in checks.items():
        is_valid = is_valid.when(kind == KINDS.index(name), check)
    return is_valid


def _hash_context_patterns(before: Column, after: Column) -> Column:
    """Hash the preceding one, two and three words, the next two, and one word on each side."""
    left, right = (
        F.regexp_extract_all(F.lower(context), F.lit(r"\p{L}+"), 0)
        for context in (before, after)
    )

    def hash_pattern(n_left: int, n_right: int) -> Column:
        words = F.slice(left, F.size(left) - n_left + 1, n_left), F.slice(
            right, 1, n_right
        )
        has_enough_words = (F.size(left) >= n_left) & (F.size(right) >= n_right)
        return F.when(has_enough_words, F.xxhash64(F.lit(n_left), *words))

    context_sizes = [(1, 0), (2, 0), (3, 0), (0, 2), (1, 1)]
    return F.array_compact(F.array(*(hash_pattern(*sizes) for sizes in context_sizes)))


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Extract one row per seed or candidate mention.

    Each row has ``doc_id``, ``kind``, ``start``, ``end``, ``instance`` and ``patterns``. Spark's
    regex functions do not return the offset of every match, so offsets are computed as a running
    sum of gap and match lengths.
    """
    matches_by_kind = []
    for kind, regex in enumerate([*SEED_PATTERNS.values(), _CANDIDATE_PATTERN]):
        values = F.regexp_extract_all("text", F.lit(regex), 0).alias("value")
        segments = F.arrays_zip(F.split("text", regex).alias("gap"), values).alias(
            "pieces"
        )
        matches_by_kind.append(F.struct(F.lit(kind).alias("kind"), segments))
    gap = F.col("piece.gap")
    value = F.col("piece.value")
    segments = (
        texts.filter(F.col("text").rlike(f"[0-9]|{_AT_SIGN_PATTERN}"))
        .select("doc_id", F.inline(F.array(*matches_by_kind)))
        .filter(F.size("pieces") > 1)
        .select("doc_id", "kind", F.posexplode("pieces").alias("number", "piece"))
        .select(
            "doc_id",
            "kind",
            "number",
            value,
            (F.length(gap) + F.length(value)).alias("advance"),
            F.right(gap, F.lit(_CONTEXT_CHARACTERS)).alias("before"),
            F.left(gap, F.lit(_CONTEXT_CHARACTERS)).alias("opening"),
        )
    )
    match_window = Window.partitionBy("doc_id", "kind").orderBy("number")
    with_offsets = segments.withColumns(
        {
            "end": F.sum("advance").over(match_window),
            "after": F.lead("opening").over(match_window),
        }
    )
    value = F.col("value")
    return with_offsets.filter(
        value.isNotNull() & _is_valid(F.col("kind"), value)
    ).select(
        "doc_id",
        "kind",
        (F.col("end") - F.length(value)).alias("start"),
        "end",
        F.xxhash64(F.regexp_replace(F.lower(value), "[ ()-]", "")).alias("instance"),
        _hash_context_patterns(F.col("before"), F.col("after")).alias("patterns"),
    )


def _drop_overlapping_candidates(mentions: DataFrame) -> DataFrame:
    """Drop candidates that overlap a seed."""
    is_seed = F.col("kind") != _CANDIDATE_KIND
    doc_window = Window.partitionBy("doc_id")
    last_end = F.max(F.when(is_seed, F.col("end"))).over(doc_window.orderBy("start"))
    next_start = F.min(F.when(is_seed, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps = (last_end > F.col("start")) | (next_start < F.col("end"))
    flagged = mentions.withColumn("overlaps", F.coalesce(overlaps, F.lit(False)))
    return flagged.filter(is_seed | ~F.col("overlaps")).drop("overlaps")


def _build_pattern_graph(mentions: DataFrame, min_support: int) -> DataFrame:
    """Return ``pattern``-``instance`` edges for patterns with ``degree`` above ``min_support``."""
    edges = mentions.select(
        F.explode("patterns").alias("pattern"), "instance"
    ).distinct()
    degrees = edges.groupBy("pattern").agg(F.count("*").alias("degree"))
    return salted_join(
        edges, degrees.filter(F.col("degree") > min_support), ["pattern"], "instance"
    )


def _bootstrap(
    workspace: Workspace,
    mentions: DataFrame,
    steps: int,
    min_confidence: float,
    min_support: int,
) -> DataFrame:
    """Return the ``kind`` and ``confidence`` of each seed or discovered ``instance``."""
    graph = workspace.store(_build_pattern_graph(mentions, min_support), "graph")
    seeds = mentions.filter(F.col("kind") != _CANDIDATE_KIND).groupBy("instance")
    seed_confidence = F.lit(1.0).alias("confidence")
    labels = workspace.store(
        seeds.agg(F.min("kind").alias("kind"), seed_confidence), "known"
    )
    scored_kind = F.struct("confidence", "kind")
    total_confidence = F.round(F.sum("confidence"), 6)
    for _ in range(steps):
        # Smooth the denominator by 1 to penalize patterns with few supporting identifiers.
        precision = (F.sum("confidence") / (F.max("degree") + 1)).alias("confidence")
        trusted_patterns = (
            salted_join(graph, labels, ["instance"], "pattern")
            .groupBy("pattern", "kind")
            .agg(precision, F.count("*").alias("support"))
            .filter(
                (F.col("confidence") >= min_confidence)
                & (F.col("support") >= min_support)
            )
        )
        propagated = salted_join(
            graph, trusted_patterns, ["pattern"], "instance"
        ).select(labels.columns)
        best = (
            labels.union(propagated)
            .groupBy("instance")
            .agg(F.max(scored_kind).alias("belief"))
        )
        previous_labels = labels
        labels = workspace.store(best.select("instance", "belief.*"), "known")
        if (
            previous_labels.agg(total_confidence).first()
            == labels.agg(total_confidence).first()
        ):
            break
        workspace.release(previous_labels)
    return labels


def find_personal_data(
    docs: DataFrame,
    steps: int = STEPS,
    min_confidence: float = MIN_CONFIDENCE,
    min_support: int = MIN_SUPPORT,
) -> DataFrame:
    """Return each document's personal data ``spans``, sorted in ``KINDS`` order and then by start.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, a ``confidence``,
    and ``is_seed``. Seeds are the leftmost matches of each kind that pass validation: IP octets up
    to 255, card numbers of 16 to 19 digits with a valid Luhn checksum, and phone numbers of 8 to 15
    digits. Seeds are always retained, even when two kinds overlap. A pattern is trusted once it
    matches ``min_support`` distinct known identifiers and reaches ``min_confidence``. Discovered
    identifiers are at most ``steps`` pattern hops from a seed.

    Empty and null texts have no spans, and long texts are scanned in full. Duplicate documents add
    no support. Confidence ties resolve to the later entry in ``KINDS``. See ``corpus`` for other
    edge cases.
    """
    texts = select_document_texts(docs)
    with scratch_space(docs.sparkSession, "personal-data") as workspace:
        mentions = workspace.store(
            _drop_overlapping_candidates(_extract_mentions(texts)), "mentions"
        )
        labels = _bootstrap(workspace, mentions, steps, min_confidence, min_support)
        locations = mentions.drop("patterns").withColumn(
            "is_seed", F.col("kind") != _CANDIDATE_KIND
        )
        seeds = locations.filter("is_seed").withColumn("confidence", F.lit(1.0))
        candidates = locations.filter("NOT is_seed").drop("kind")
        detections = seeds.unionByName(
            salted_join(candidates, labels, ["instance"], "doc_id")
        )

        span_struct = F.struct("kind", "start", "end", "confidence", "is_seed")
        sorted_spans = F.sort_array(F.collect_list(span_struct))
        spans = F.transform(
            sorted_spans, lambda span: span.withField("kind", F.lit(KINDS)[span.kind])
        )
        spans_by_doc = detections.groupBy("doc_id").agg(spans.alias("spans"))
        all_docs = join_by_id(texts.select("doc_id"), spans_by_doc, "left")
        return materialize(
            all_docs.withColumn("spans", F.coalesce("spans", F.array())), "spans"
        )
