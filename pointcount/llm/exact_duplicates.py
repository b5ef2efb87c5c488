"""Exact duplicate detection using a cuckoo filter index of the live documents' digests.

The index has two parts. *Filters* has one row per digest shard, holding a cuckoo filter, its keys
and their reference counts. The counts determine when a key can be deleted, and the keys are used
to rebuild the filter on overflow. *Content* holds the normalised texts, bucketed by ``doc_id`` so
that large duplicate groups cannot skew a bucket.

Only digests are checked against the filters. A miss proves the text is new and needs no further
work. A hit may be a false positive, so it is verified by comparing the full texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointcount.llm import arrays
from pointcount.llm.buckets import BucketedTables, load_state, save_state
from pointcount.llm.corpus import select_document_texts, join_by_id
from pointcount.llm.cuckoo import CuckooFilter
from pointcount.llm.expressions import lower_ascii
from pointcount.operators import salted_join
from pointcount.runtime.scratch import Workspace, materialize, scratch_space
from pointcount.runtime.session import create_literal_df
from pointcount.runtime.sizing import MIB, estimate_task_count

SHARDS_PER_BUCKET = 4

_INPUT_BYTES_PER_BUCKET = 16 * MIB
_KEYS_PER_STEP = 1024
_CONTENT_SCHEMA = "doc_id long, key long, text_sha256 string, text string"
_FILTERS_SCHEMA = "shard long, slots binary, keys binary, copies binary, hits binary"
_KEYS_SCHEMA = "shard long, keys binary, copies binary"


def digest_key(digest: Column) -> Column:
    """Hash a digest to its 64-bit filter key."""
    return F.xxhash64(digest)


def _with_content_hash(texts: DataFrame) -> DataFrame:
    normalised = texts.select("doc_id", lower_ascii(F.col("text")).alias("text"))
    hashed = normalised.withColumn("text_sha256", F.sha2("text", 256))
    key = digest_key(F.col("text_sha256")).alias("key")
    return hashed.select("doc_id", key, "text_sha256", "text")


def _count_keys(batches, shards: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, copies = np.unique(
            batch["key"].to_numpy().view(np.uint64), return_counts=True
        )
        yield arrays.pack(
            "shard", arrays.assign_shards(keys, shards), keys=keys, copies=copies
        )


def _sum_copies_by_key(
    keys: np.ndarray, copies: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unique_indices, totals = arrays.sum_by_key(keys, copies)
    return keys[unique_indices], totals


class _FilterShard:
    """One deserialized row of the filters table, with its incoming keys."""

    def __init__(self, row: pa.RecordBatch):
        self.number = row["shard"][0]
        self.filter = CuckooFilter(arrays.unpack(row["slots"], np.uint16))
        self.keys = arrays.unpack(row["keys"], np.uint64)
        self.copies = arrays.unpack(row["copies"], np.int64)
        self.hits = arrays.unpack(row["hits"], np.uint64)
        incoming = row["arrivals"].flatten()
        self._new_keys = arrays.unpack(incoming.field("keys"), np.uint64)
        self._new_copies = arrays.unpack(incoming.field("copies"), np.int64)

    def insert(self) -> None:
        """Probe the filter with the incoming keys, inserting misses and recording hits."""
        inserted, hits = [self.keys], [self.hits]

        def insert_keys(keys: np.ndarray) -> None:
            inserted.append(keys)
            if not self.filter.insert(keys):
                self.filter.grow(np.concatenate(inserted))

        for start in range(0, len(self._new_keys), _KEYS_PER_STEP):
            chunk = slice(start, start + _KEYS_PER_STEP)
            keys, copies = _sum_copies_by_key(
                self._new_keys[chunk], self._new_copies[chunk]
            )
            is_hit = self.filter.contains(keys)
            insert_keys(keys[~is_hit])
            hits.append(keys[is_hit | (copies > 1)])
        self.hits = np.unique(np.concatenate(hits))
        # Insert false positives too, or deleting the colliding key would cause a false negative.
        insert_keys(np.setdiff1d(self.hits, np.concatenate(inserted)))
        self._count(self._new_copies)

    def delete(self) -> None:
        """Decrement the incoming keys' reference counts and remove keys that reach zero."""
        self._count(-self._new_copies)
        is_live = self.copies > 0
        self.filter.delete(self.keys[~is_live])
        self.keys, self.copies = self.keys[is_live], self.copies[is_live]
        self.hits = np.intersect1d(self.hits, self.keys)

    def packed(self) -> pa.RecordBatch:
        """Serialize the shard to a row of the filters table."""
        columns = {"keys": self.keys, "copies": self.copies, "hits": self.hits}
        return arrays.pack_row(
            "shard", self.number, slots=self.filter.buckets.ravel(), **columns
        )

    def _count(self, deltas: np.ndarray) -> None:
        keys = np.concatenate([self.keys, self._new_keys])
        self.keys, self.copies = _sum_copies_by_key(
            keys, np.concatenate([self.copies, deltas])
        )


def _update_shards(batches, change) -> Iterator[pa.RecordBatch]:
    for shard in map(_FilterShard, arrays.iter_row_batches(batches)):
        change(shard)
        yield shard.packed()


def _probe_filters(batches) -> Iterator[pa.RecordBatch]:
    for row in arrays.iter_row_batches(batches):
        keys = np.unique(
            arrays.unpack(row["arrivals"].flatten().field("keys"), np.uint64)
        )
        is_hit = CuckooFilter(arrays.unpack(row["slots"], np.uint16)).contains(keys)
        yield pa.record_batch({"key": keys[is_hit].view(np.int64)})


def _unpack_hits(batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"key": arrays.unpack(batch["hits"], np.int64)})


class DigestIndex:
    """A digest index persisted in a workspace. An existing index reopens with its saved settings.

    Size ``buckets`` at one per 30 MB of text that the index is expected to hold. Consume results
    before the next insert or delete, which releases the filter tables they depend on.
    """

    def __init__(self, space: Workspace, buckets: int = 64):
        self._space = space
        self._state = load_state(space) or {
            "buckets": buckets,
            "filters": [],
            "content": [],
        }
        self._shards = self._state["buckets"] * SHARDS_PER_BUCKET
        self._by_shard = BucketedTables(space, "shard", self._state["buckets"])
        self._by_id = BucketedTables(space, "doc_id", self._state["buckets"])

    def insert(self, docs: DataFrame) -> None:
        """Insert documents. Ids already in the index are skipped, so reruns are idempotent."""
        new_docs = join_by_id(
            self._by_id.align(select_document_texts(docs)), self._live(), "left_anti"
        )
        new_table = self._by_id.write(_with_content_hash(new_docs), "content")
        content = [*self._state["content"], new_table]
        self._commit(
            self._by_id.read(new_table, _CONTENT_SCHEMA), _FilterShard.insert, content
        )

    def delete(self, ids: DataFrame) -> None:
        """Delete documents and their texts by ``doc_id``. Unknown ids are ignored.

        Every content bucket is rewritten, so prefer bulk deletes.
        """
        ids = self._by_id.align(ids.select(F.col("doc_id").cast("long")))
        new_table = self._by_id.write(
            join_by_id(self._live(), ids, "left_anti"), "content"
        )
        self._commit(
            join_by_id(self._live(), ids, "left_semi"), _FilterShard.delete, [new_table]
        )

    def groups(self) -> DataFrame:
        """Return each live document's duplicate group, in the ``find_exact_duplicates`` schema."""
        hits = self._filters().select("hits").mapInArrow(_unpack_hits, "key long")
        candidates = self._with_keys(self._live(), hits)
        verified = self._with_group(candidates, candidates)
        keep_id = F.coalesce("keep_id", "doc_id")
        return join_by_id(self._live(), verified, "left").select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (keep_id == F.col("doc_id")).alias("kept"),
            "text_sha256",
        )

    def look_up(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``keep_id`` and ``group_size`` for ``docs`` whose text is indexed."""
        queries = _with_content_hash(select_document_texts(docs))
        probes = self._arrivals(queries).select("slots", "arrivals")
        hits = materialize(probes.mapInArrow(_probe_filters, "key long"), "hits")
        return self._with_group(
            self._with_keys(queries, hits), self._with_keys(self._live(), hits)
        )

    @staticmethod
    def _with_keys(content: DataFrame, keys: DataFrame) -> DataFrame:
        """Filter ``content`` to ``keys``, resolving the ids first to avoid shuffling texts."""
        ids = salted_join(content.select("doc_id", "key"), keys, ["key"], "doc_id")
        return join_by_id(content, ids.select("doc_id"), "left_semi")

    @staticmethod
    def _with_group(queries: DataFrame, live_docs: DataFrame) -> DataFrame:
        """Join each query document to the group of live documents with identical text."""
        keys = ["key", "text"]
        groups = live_docs.groupBy(keys).agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
        return salted_join(
            queries.select("doc_id", *keys), groups, keys, "doc_id"
        ).drop(*keys)

    def _arrivals(self, content: DataFrame) -> DataFrame:
        """Return every filter shard with its map-side key counts from ``content``."""
        key_counts = content.select("key").mapInArrow(
            partial(_count_keys, shards=self._shards), _KEYS_SCHEMA
        )
        all_shards = self._space.spark.range(self._shards).toDF("shard")
        key_counts = self._by_shard.align(
            key_counts.unionByName(all_shards, allowMissingColumns=True)
        )
        incoming = F.collect_list(F.struct("keys", "copies")).alias("arrivals")
        shards = key_counts.groupBy("shard").agg(incoming)
        return shards.join(self._filters().hint("merge"), "shard", "left")

    def _commit(self, changed_docs: DataFrame, change, content: list[str]) -> None:
        rows = self._arrivals(changed_docs).mapInArrow(
            partial(_update_shards, change=change), _FILTERS_SCHEMA
        )
        filters = [self._by_shard.write(rows, "filters")]
        old_state, self._state = self._state, {
            **self._state,
            "filters": filters,
            "content": content,
        }
        save_state(self._space, self._state)
        self._by_shard.release(*old_state["filters"])
        self._by_id.release(*set(old_state["content"]) - set(content))

    def _filters(self) -> DataFrame:
        return self._scan(self._by_shard, self._state["filters"], _FILTERS_SCHEMA)

    def _live(self) -> DataFrame:
        return self._scan(self._by_id, self._state["content"], _CONTENT_SCHEMA)

    def _scan(self, tables: BucketedTables, names: list[str], schema: str) -> DataFrame:
        if not names:
            return create_literal_df(self._space.spark, [], schema)
        return reduce(DataFrame.union, (tables.read(name, schema) for name in names))


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are identical after ASCII lowercasing.

    Returns one row per document with ``keep_id`` (the largest ``doc_id`` in its group),
    ``group_size``, a ``kept`` flag and the ``text_sha256`` of its normalised text. Null and empty
    texts form one group, and long texts are compared in full. See ``corpus`` for other edge
    cases.
    """
    with scratch_space(docs.sparkSession, "digests") as space:
        index = DigestIndex(space, estimate_task_count(docs, _INPUT_BYTES_PER_BUCKET))
        index.insert(docs)
        return materialize(index.groups(), "exact-duplicates")
