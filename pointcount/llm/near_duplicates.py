"""Near-duplicate clustering: Order MinHash generates candidates and banded alignment verifies them.

Each text is represented as a sequence of five-word shingles. Two texts are *near duplicates* if
their edit similarity, ``1 - edit distance / longer length``, reaches the threshold, and a cluster
is a connected component of such pairs. Texts with the same sketch share a *bucket*; a
near-duplicate pair shares at least one with probability above 99%.

Buckets are neither capped in size nor expanded into all pairs:

1. Exact duplicates are reduced to one representative.
2. Each bucket member is aligned with the bucket's most central text.
3. If a large bucket still spans several components, its members are rebucketed by their rarest
   shingles (prefix filtering). Near duplicates must share one of those (Chaudhuri, Ganti and
   Kaushik, 2006).
4. Only members outside their bucket's largest component are paired with the other members.

This loses no connection that an all-pairs alignment of every bucket would find.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointcount.llm import alignment, arrays, order_minhash
from pointcount.llm.corpus import select_document_texts, join_by_id
from pointcount.models.components import connected_components
from pointcount.operators import join_lookup, salted_join
from pointcount.runtime.scratch import Workspace, materialize, scratch_space

# Above this bucket size, prefix filtering on the rarest shingles is cheaper than pairing members.
_LARGE_BUCKET_THRESHOLD = 8
_SLICE_BYTES = 2**20


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Each text gets ``sketches`` sketches of ``sketch_length`` shingles. A single sketch finds a pair
    at the threshold ``t`` with probability ``(t / (2 - t)) ** sketch_length``.
    """

    threshold: float = 0.8
    words_per_shingle: int = 5
    sketches: int = 24
    sketch_length: int = 4

    def max_edits(self, length: Column) -> Column:
        """Return the maximum edit distance for a match, allowing for floating-point error."""
        return F.floor((1 - self.threshold) * length + 1e-9)


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.view(np.int64))


def _with_sketches(batches, similarity: SimilarityConfig) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_text_batches(batches, _SLICE_BYTES):
        hashes, offsets = order_minhash.shingles(
            batch["text"], similarity.words_per_shingle
        )
        count = similarity.sketches
        length = similarity.sketch_length
        sketches = order_minhash.sketches(hashes, offsets, count, length)
        buckets = _lists(
            sketches.ravel(), arrays.sizes_to_offsets((np.diff(offsets) > 0) * count)
        )
        yield batch.drop_columns("text").append_column("buckets", buckets)


def _with_shingles(batches, similarity: SimilarityConfig) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_text_batches(batches, _SLICE_BYTES):
        shingles = _lists(
            *order_minhash.shingles(batch["text"], similarity.words_per_shingle)
        )
        yield batch.drop_columns("text").append_column("shingles", shingles)


def _filter_similar_pairs(batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(
            batch["of_a"], batch["of_b"], batch["max_edits"].to_pylist(), strict=True
        )
        is_near_duplicate = [
            alignment.is_within_edit_distance(
                first.values.to_numpy(), second.values.to_numpy(), max_edits
            )
            for first, second, max_edits in pairs
        ]
        pair_ids = batch.drop_columns(["of_a", "of_b", "max_edits"])
        yield pair_ids.filter(pa.array(is_near_duplicate, pa.bool_()))


def _find_candidates(
    texts: DataFrame, distinct_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the texts that share ``buckets``, with their ``shingles`` and ``centrality``.

    Centrality is the total size of a text's shared buckets. It favours originals, which collide
    with more of their copies than the copies do.
    """
    members = distinct_texts.select("doc_id", F.explode("buckets").alias("bucket"))
    sizes = members.groupBy("bucket").count().filter(F.col("count") > 1)
    shared_buckets = (
        salted_join(members, sizes, ["bucket"], "doc_id")
        .groupBy("doc_id")
        .agg(
            F.collect_list("bucket").alias("buckets"),
            F.sum("count").alias("centrality"),
        )
    )
    return join_by_id(texts, shared_buckets).mapInArrow(
        partial(_with_shingles, similarity=similarity),
        "doc_id long, buckets array<long>, centrality long, shingles array<long>",
    )


def _pair_with_centres(members: DataFrame) -> DataFrame:
    centre = F.max_by("doc_id", F.struct("centrality", "doc_id")).alias("b")
    pairs = salted_join(
        members, members.groupBy("bucket").agg(centre), ["bucket"], "doc_id"
    )
    return pairs.select(F.col("doc_id").alias("a"), "b").filter("a != b").distinct()


def _bucket_by_rarest_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each text to a ``bucket`` for each of its ``max_edits + 1`` rarest shingles."""
    shingles = texts.select(
        "doc_id", "component", F.explode("shingles").alias("bucket")
    )
    frequencies = shingles.groupBy("bucket").count().filter(F.col("count") > 1)
    # A shingle that occurs once gets a null count, sorts first, and cannot match another text.
    ranked = F.sort_array(F.collect_list(F.struct("count", "bucket")))
    return (
        salted_join(shingles, frequencies, ["bucket"], "doc_id", "left")
        .groupBy("doc_id", "component")
        .agg(F.slice(ranked, 1, similarity.max_edits(F.count("*")) + 1).alias("rarest"))
        .select("doc_id", "component", F.inline("rarest"))
        .dropna()
    )


def _get_unresolved_members(
    workspace: Workspace,
    members: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the members of buckets that span several components, rebucketing large buckets."""
    is_unresolved = (F.min("component") != F.max("component")).alias("is_divided")
    buckets = members.groupBy("bucket").agg(F.count("*").alias("count"), is_unresolved)
    unresolved_buckets = buckets.filter("is_divided").drop("is_divided")
    unresolved = workspace.store(
        salted_join(members, unresolved_buckets, ["bucket"], "doc_id"), "members"
    )
    is_large = F.col("count") > _LARGE_BUCKET_THRESHOLD
    component = F.min("component").alias("component")
    to_rebucket = unresolved.filter(is_large).groupBy("doc_id").agg(component)
    to_rebucket = workspace.store(
        join_by_id(candidates.select("doc_id", "shingles"), to_rebucket), "crowd"
    )
    rebucketed = unresolved.filter(~is_large).unionByName(
        _bucket_by_rarest_shingles(to_rebucket, similarity)
    )
    return workspace.store(rebucketed.drop("count").distinct(), "members")


def _pair_across_components(members: DataFrame) -> DataFrame:
    """Pair bucket members from different components. ``b`` is never in the largest component."""
    sizes = members.groupBy("bucket", "component").count()
    largest = F.max_by("component", F.struct("count", "component")).alias("largest")
    unresolved_buckets = (
        sizes.groupBy("bucket")
        .agg(largest, F.count("*").alias("parts"))
        .filter("parts > 1")
    )
    outside_largest = (
        salted_join(members, unresolved_buckets, ["bucket"], "doc_id")
        .filter("component != largest")
        .selectExpr("bucket", "largest", "doc_id AS b", "component AS other")
    )
    pairs = salted_join(members, outside_largest, ["bucket"], "doc_id")
    canonical_pairs = pairs.filter("component = largest OR component < other")
    return canonical_pairs.select(
        F.col("doc_id").alias("a"), "b", "component", "other"
    ).distinct()


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the pairs that are near duplicates. The join key ``b`` may be heavily skewed."""
    shingles_a, shingles_b = (
        candidates.selectExpr(f"doc_id AS {s}", f"shingles AS of_{s}") for s in "ab"
    )
    joined = salted_join(pairs, shingles_b, ["b"], "a").join(
        shingles_a.hint("merge"), "a"
    )
    max_edits = similarity.max_edits(F.greatest(F.size("of_a"), F.size("of_b")))
    schema = joined.drop("of_a", "of_b").schema
    return joined.withColumn("max_edits", max_edits).mapInArrow(
        _filter_similar_pairs, schema
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = join_by_id(df, components.withColumnRenamed("node", "doc_id"), "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _assign_components(
    workspace: Workspace,
    distinct_texts: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Label each distinct text with its connected ``component`` in the near-duplicate graph."""
    members = candidates.select(
        "doc_id", "centrality", F.explode("buckets").alias("bucket")
    )
    centre_pairs = workspace.store(_pair_with_centres(members), "pairs")
    initial_components = connected_components(
        _verify_pairs(centre_pairs, candidates, similarity), space=workspace
    )

    members = workspace.store(
        _with_component(members.drop("centrality"), initial_components), "members"
    )
    cross_pairs = _pair_across_components(
        _get_unresolved_members(workspace, members, candidates, similarity)
    )
    cross_edges = _verify_pairs(
        workspace.store(cross_pairs, "pairs"), candidates, similarity
    )
    merged_components = connected_components(
        cross_edges.selectExpr("component AS a", "other AS b"), space=workspace
    )

    texts = _with_component(distinct_texts.drop("buckets"), initial_components)
    texts = join_lookup(
        texts,
        merged_components.toDF("component", "whole"),
        ["component"],
        "doc_id",
        "left",
    )
    return workspace.store(
        texts.withColumn("component", F.coalesce("whole", "component")), "texts"
    )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates and return ``class_id``, ``class_size`` and ``kept`` per document.

    A cluster's ID is its smallest ``doc_id``, and that document is marked ``kept``. Comparison
    covers the full text and ignores case, ASCII punctuation and whitespace. A text with fewer than
    five words forms one shingle. Texts without words, including empty and null ones, cluster only
    with exact duplicates. See ``corpus`` for how other edge cases are handled.
    """
    texts = select_document_texts(docs)
    with scratch_space(docs.sparkSession, "near-duplicates") as workspace:
        sketched = texts.withColumn("digest", F.unhex(F.sha2("text", 256))).mapInArrow(
            partial(_with_sketches, similarity=similarity),
            "doc_id long, digest binary, buckets array<long>",
        )
        sketched = workspace.store(sketched, "sketches")
        distinct_texts = sketched.groupBy("digest", "buckets").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
        distinct_texts = workspace.store(distinct_texts, "distinct-texts")
        candidates = workspace.store(
            _find_candidates(texts, distinct_texts, similarity), "candidates"
        )
        members = _assign_components(workspace, distinct_texts, candidates, similarity)
        clusters = members.groupBy("component").agg(
            F.min("doc_id").alias("class_id"), F.sum("copies").alias("class_size")
        )
        text_clusters = salted_join(
            members.drop("doc_id"), clusters, ["component"], "digest"
        )
        doc_clusters = salted_join(
            sketched.select("doc_id", "digest"), text_clusters, ["digest"], "doc_id"
        )
        is_representative = (F.col("doc_id") == F.col("class_id")).alias("kept")
        return materialize(
            doc_clusters.select("doc_id", "class_id", "class_size", is_representative),
            "classes",
        )
