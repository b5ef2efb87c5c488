"""Detect benchmark passages in training documents with a positional inverted index.

Every word in the corpus is stored as a posting: term, document and position. A phrase query looks
up only its rarest terms. Their posting lists are shifted by each term's offset in the phrase and
intersected, and the few remaining start positions are verified against the document's words.

Postings are sorted by term within each partition, so building the index needs no shuffle and the
posting list of a very common word is spread across all files. Only Spark built-ins are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointcount.llm.corpus import select_document_texts, join_by_id
from pointcount.llm.expressions import let, lower_ascii, sanitize_text
from pointcount.operators import join_lookup
from pointcount.runtime.scratch import Workspace, materialize, scratch_space

WINDOW = 10
INTERSECTED_LISTS = 2

# All non-alphanumeric ASCII characters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, _SEPARATORS), "")


def words(text: Column) -> Column:
    """Tokenize text on non-alphanumeric ASCII characters and lowercase ASCII letters."""
    return F.transform(_split_words(text), lower_ascii)


def build_item_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return each item's distinct sliding windows of ``window`` words, as ``words`` arrays.

    A shorter item produces a single window, and an item with no words produces none.
    """

    def build_windows(item_words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(item_words) - window + 1, F.lit(1))
        )
        return F.transform(starts, lambda start: F.slice(item_words, start, window))

    windows = benchmark.select(
        "item_id", F.explode(let(words(sanitize_text()), build_windows)).alias("words")
    )
    return windows.filter(F.size("words") > 0).distinct()


def _explode_nearby_positions(position: Column, slop: int) -> Column:
    """Generate one row for each position within ``slop`` of ``position``."""
    return F.explode(F.sequence(position - slop, position + slop)) if slop else position


def _verify_candidates(text_words: Column, slop: int) -> Column:
    """Return a document's ``candidates`` whose words all match, with their ``positions``."""
    shifts_by_distance = F.lit(sorted(range(-slop, slop + 1), key=abs))

    def locate_candidate(candidate: Column) -> Column:
        def find_position(word: Column, offset: Column) -> Column:
            shifts = F.when(offset == 0, F.lit([0])).otherwise(shifts_by_distance)
            indices = F.transform(
                shifts, lambda shift: candidate["start"] + offset + shift
            )
            return F.get(
                F.filter(indices, lambda index: F.get(text_words, index) == word), 0
            )

        positions = F.transform(candidate["words"], find_position).alias("positions")
        return F.struct(candidate["words"].alias("words"), positions)

    located = F.transform("candidates", locate_candidate)
    return F.filter(located, lambda match: F.forall(match["positions"], F.isnotnull))


@dataclass(frozen=True)
class PositionalIndex:
    """A positional inverted index of ``texts``. Searches store intermediate tables in ``space``."""

    space: Workspace
    texts: DataFrame
    postings: DataFrame

    @classmethod
    def build(cls, space: Workspace, docs: DataFrame) -> PositionalIndex:
        """Index every word of every document, keyed by the word's 64-bit hash."""
        texts = select_document_texts(docs)
        raw_words = F.posexplode(_split_words(F.col("text"))).alias("position", "word")
        term = F.xxhash64(lower_ascii(F.col("word"))).alias("term")
        postings = texts.select("doc_id", raw_words).select(term, "doc_id", "position")
        return cls(
            space, texts, space.store(postings.sortWithinPartitions("term"), "postings")
        )

    def word_counts(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` for every document."""
        counts = self.postings.groupBy("doc_id").agg(F.count("*").alias("n_words"))
        return join_by_id(self.texts.select("doc_id"), counts, "left").fillna(0)

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of ``phrases``, whose ``words`` column is tokenized by ``words()``.

        A match is anchored at the phrase's first word, and each later word must be within ``slop``
        of its expected position. Returns the columns of ``phrases``, the ``doc_id``, the zero-based
        word ``positions``, and whether the match is ``exact``.
        """
        keyed_phrases = phrases.select("words").distinct()
        keyed_phrases = keyed_phrases.withColumn(
            "phrase", F.monotonically_increasing_id()
        )
        keyed_phrases = self.space.store(keyed_phrases, "phrases")
        starts = self._intersect(
            self.space.store(self._rarest_terms(keyed_phrases), "probes"), slop
        )
        candidates = (
            join_lookup(
                self.space.store(starts, "starts"), keyed_phrases, ["phrase"], "doc_id"
            )
            .groupBy("doc_id")
            .agg(F.collect_list(F.struct("start", "words")).alias("candidates"))
        )
        verified = let(
            words(F.col("text")),
            lambda text_words: _verify_candidates(text_words, slop),
        )
        matches = join_by_id(self.texts, candidates).select(
            "doc_id", F.inline(verified)
        )
        start = F.col("positions")[0]
        is_exact = F.col("positions") == F.sequence(
            start, start + F.size("positions") - 1
        )
        matches = self.space.store(matches.withColumn("exact", is_exact), "matches")
        return join_lookup(
            matches, self.space.store(phrases, "asked"), ["words"], "doc_id"
        )

    def _lists(self, terms: DataFrame) -> DataFrame:
        """Return the postings for the given terms."""
        distinct_terms = self.space.store(terms.select("term").distinct(), "terms")
        return join_lookup(self.postings, distinct_terms, ["term"], "doc_id")

    def _rarest_terms(self, keyed_phrases: DataFrame) -> DataFrame:
        """Return each phrase's ``probes``, rarest first.

        Phrases containing an unindexed term cannot match and are dropped.
        """
        terms = keyed_phrases.select(
            "phrase", F.posexplode("words").alias("offset", "word")
        )
        terms = terms.select("phrase", "offset", F.xxhash64("word").alias("term"))
        frequencies = self.space.store(
            self._lists(terms).groupBy("term").count(), "frequencies"
        )
        term_counts = join_lookup(
            terms, frequencies, ["term"], "phrase", "left"
        ).fillna(0, "count")
        ranked = F.sort_array(F.collect_list(F.struct("count", "offset", "term")))
        rarest = F.slice(ranked, 1, INTERSECTED_LISTS)
        probes = term_counts.groupBy("phrase").agg(rarest.alias("probes"))
        return probes.filter(F.col("probes")[0]["count"] > 0)

    def _intersect(self, probes: DataFrame, slop: int) -> DataFrame:
        """Intersect the probes' posting lists into candidate ``(phrase, doc_id, start)`` rows."""

        def get_probe(rank: int) -> Column:
            return F.element_at("probes", F.least(F.lit(rank), F.size("probes")))

        rarest = probes.withColumn("term", get_probe(1)["term"])
        start = _explode_nearby_positions(
            F.col("position") - get_probe(1)["offset"], slop
        ).alias("start")
        starts = join_lookup(self.postings, rarest, ["term"], "doc_id")
        starts = starts.select("phrase", "probes", "doc_id", start)
        for rank in range(2, INTERSECTED_LISTS + 1):
            term = get_probe(rank)["term"]
            position = F.col("start") + get_probe(rank)["offset"]
            postings = self._lists(probes.select(term.alias("term")))
            postings = postings.withColumn(
                "position", _explode_nearby_positions(F.col("position"), slop)
            )
            expected = starts.withColumns({"term": term, "position": position})
            starts = expected.join(
                postings.hint("merge"), ["doc_id", "position", "term"], "left_semi"
            )
        return starts.select("phrase", "doc_id", "start").distinct()


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = 0
) -> DataFrame:
    """Measure each document's overlap with benchmark items, using n-grams of ``window`` words.

    ``benchmark`` has ``item_id`` and ``text``. Returns one row per document with ``n_words``,
    ``n_hit`` (the number of words covered by any match), ``items`` (the sorted ids of the matched
    items, as strings) and a ``contaminated`` flag.

    In both inputs, null and empty texts have no words and long texts are not truncated. Duplicate
    items count once. An item with a null id counts towards ``n_hit`` but is omitted from ``items``.
    See ``corpus`` for other edge cases.
    """
    with scratch_space(docs.sparkSession, "decontamination") as space:
        index = PositionalIndex.build(space, docs)
        matches = index.search(build_item_windows(benchmark, window), slop)
        item_id = F.col("item_id").cast("string")
        hits = (
            matches.select("doc_id", item_id, F.explode("positions").alias("position"))
            .groupBy("doc_id")
            .agg(
                F.collect_set("position").alias("hit"),
                F.collect_set("item_id").alias("items"),
            )
        )
        summary = join_by_id(index.word_counts(), hits, "left").select(
            "doc_id",
            "n_words",
            F.coalesce(F.array_size("hit"), F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce(F.sort_array("items"), F.array()).alias("items"),
            F.col("hit").isNotNull().alias("contaminated"),
        )
        return materialize(summary, "contamination")
