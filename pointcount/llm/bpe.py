"""Byte-pair encoding (BPE) by dynamic programming over prefixes, without replaying merges.

A token sequence is the encoding of its text if and only if every adjacent pair is *compatible*,
meaning that encoding the pair's own text yields that pair (Berglund and van der Merwe, 2023).
Each prefix of a word therefore has a unique last token: among the tokens that are a suffix of the
prefix, the only one compatible with the last token of the preceding text. An Aho-Corasick automaton
finds those suffixes, and backtracking through the last tokens gives the ids in linear time.

Vocabularies are ``tokenizers`` files with end-of-word suffixes and no whitespace. That library is
only used to normalise and pre-tokenize uncommon characters, as its Unicode tables define the rules.
"""

from __future__ import annotations

import json
import math
import os
import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from functools import partial
from itertools import chain
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from pointcount.llm import arrays
from pointcount.llm.corpus import select_document_texts

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# The normalisation and pre-tokenization steps that a tokenizer file must use to be supported.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PREPROCESSING_STEPS = [
    ("NFC", None),
    ("Replace", {"Regex": r"\s+"}),
    ("Lowercase", None),
    ("Split", {"Regex": _WORD_PATTERN}),
    ("ByteLevel", None),
]

# Equivalent fast-path patterns for printable ASCII and Latin-1 letters.
_PLAIN_RUN = re.compile("[!-~À-ÖØ-öø-ÿ]*")
_PLAIN_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[!-/:-@\[-`{-~]+")

# Tokens represent a byte as its Latin-1 character or, if non-printable, as one from U+0100 up.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_LATIN_1_TRANSLATION = dict(enumerate(_NON_PRINTABLE_BYTES, start=256))

# Code point offset that marks a word's end by shifting its last character out of the byte range.
_WORD_END_SHIFT = 0x1000
_MAX_CACHE_ENTRIES = 600_000
_SLICE_BYTES = 4 * 2**20
_SLICE_TOKENS = 2**18


def read_vocabulary(path: str | None = None) -> dict:
    """Load and validate a tokenizer file, by default the word-level one in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    steps = [
        *(spec["normalizer"] or {}).get("normalizers", []),
        *(spec["pre_tokenizer"] or {}).get("pretokenizers", []),
    ]
    has_expected_steps = [
        (step["type"], step.get("pattern")) for step in steps
    ] == _PREPROCESSING_STEPS
    if (
        not has_expected_steps
        or not spec["model"].get("end_of_word_suffix")
        or spec["decoder"]
    ):
        raise ValueError(
            f"{path} is not a lower-casing byte-pair vocabulary with word ends"
        )
    return spec


def _mark_word_end(chars: str) -> str:
    return chars[:-1] + chr(ord(chars[-1]) + _WORD_END_SHIFT)


class _MemoCache(dict):
    """Memoisation cache for a single-argument function, cleared whenever it is full."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key):
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        result = self[key] = self._function(key)
        return result


class Encoder:
    """BPE encoder. ``encode_run`` converts a run of non-whitespace text to packed 32-bit ids."""

    def __init__(self, spec: dict):
        model = spec["model"]
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        special_patterns = sorted(map(re.escape, self._special), key=len, reverse=True)
        self._around_special = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        minimal_spec = {
            **spec,
            "added_tokens": [],
            "model": {**model, "vocab": {}, "merges": []},
        }
        preprocessor = Tokenizer.from_str(json.dumps(minimal_spec))
        self._normalise = preprocessor.normalizer.normalize_str
        self._split = preprocessor.pre_tokenizer.pre_tokenize_str

        self._ranks: dict[tuple[int, int], int] = {}
        self._origins: dict[int, tuple[int, int, int]] = {}
        self._suffixes = ahocorasick.Automaton()
        self._learn_tokens(model["vocab"], model["merges"], model["end_of_word_suffix"])
        self._suffixes.make_automaton()
        self._id_count = max(self._origins) + 1
        self._pairs = _MemoCache(
            lambda pair: self._are_compatible(*divmod(pair, self._id_count))
        )
        self.encode_run = _MemoCache(self._encode_run).__getitem__

    def close(self) -> None:
        """Drop the caches to break the reference cycles that would keep this encoder in memory."""
        del self._pairs, self.encode_run

    def _encode_run(self, run: str) -> bytes:
        """Encode a run as packed token ids, mapping special tokens directly to their ids."""
        if run in self._special:
            return array("i", [self._special[run]]).tobytes()
        if _PLAIN_WORD.fullmatch(run):
            return self._encode_word(run.encode().decode("latin-1"))
        if self._around_special.search(run):
            return b"".join(map(self.encode_run, self._around_special.split(run)))
        if _PLAIN_RUN.fullmatch(run):
            return b"".join(map(self.encode_run, _PLAIN_WORD.findall(run.lower())))
        words = self._split(self._normalise(run))
        return b"".join(
            self._encode_word(word.translate(_LATIN_1_TRANSLATION)) for word, _ in words
        )

    def _learn_tokens(
        self, token_ids: dict[str, int], merges: list, end_suffix: str
    ) -> None:
        """Record the merge that produces each token. Incompatible pairs can never be merged."""

        def register_token(token: str, rank: int, left: int, right: int) -> None:
            chars = token.removesuffix(end_suffix).translate(_LATIN_1_TRANSLATION)
            pattern = _mark_word_end(chars) if token.endswith(end_suffix) else chars
            self._origins[token_ids[token]] = (rank, left, right)
            self._suffixes.add_word(pattern, (token_ids[token], len(pattern)))

        for token in token_ids:
            if len(token.removesuffix(end_suffix)) == 1:
                register_token(token, -1, -1, -1)
        for rank, merge in enumerate(merges):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            left, right = token_ids[first], token_ids[second]
            if {left, right} <= self._origins.keys() and self._are_compatible(
                left, right
            ):
                register_token(first + second, rank, left, right)
            self._ranks[left, right] = rank

    def _are_compatible(self, left: int, right: int) -> bool:
        """Check that no merge crosses the token boundary, undoing merges in reverse rank order.

        Merges of equal rank apply left to right, so only the right token loses a tie.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_suffix = self._origins[left]
            right_rank, right_prefix, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False

    def _encode_word(self, word: str) -> bytes:
        """Encode a word, given as one character per byte, as packed token ids."""
        last_tokens: list[tuple[int, int]] = []
        are_compatible = self._pairs
        id_count = self._id_count
        resolved_end = -1
        for end, match in self._suffixes.iter(_mark_word_end(word)):
            if end > resolved_end:
                prev_end = end - match[1]
                if (
                    prev_end < 0
                    or are_compatible[last_tokens[prev_end][0] * id_count + match[0]]
                ):
                    last_tokens.append(match)
                    resolved_end = end
        ids, end = [], resolved_end
        while end >= 0:
            token_id, length = last_tokens[end]
            ids.append(token_id)
            end -= length
        return array("i", ids[::-1]).tobytes()


def _split_runs(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into non-whitespace runs and return them with per-text offsets.

    A full stop or comma after a letter always starts a word; splitting there reduces distinct runs.
    """
    data, offsets = arrays.get_byte_buffer(texts)
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    boundaries = np.concatenate(
        [offsets, punctuation[arrays.is_between(data[punctuation - 1], "a", "z")]]
    )
    in_run = ~arrays.is_space(data)
    spans = arrays.find_words(in_run, boundaries)
    runs = arrays.to_binary_column(data[in_run], arrays.sizes_to_offsets(spans.lengths))
    return runs, spans.offsets[: len(offsets)]


def _encode_texts(texts: pa.Array, encoder: Encoder) -> pa.Array:
    """Encode each distinct run once, then reassemble the token ids for each text."""
    runs, text_offsets = _split_runs(texts)
    dict_array = runs.dictionary_encode()
    distinct_runs = dict_array.dictionary.cast(pa.string()).to_numpy(
        zero_copy_only=False
    )
    encoded = pa.array(list(map(encoder.encode_run, distinct_runs)), pa.binary())
    ids, offsets = arrays.get_byte_buffer(encoded.take(dict_array.indices))
    return pa.ListArray.from_arrays(
        offsets[text_offsets].astype(np.int32) // 4, ids.view(np.int32)
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: str
) -> Iterator[pa.RecordBatch]:
    with closing(Encoder(json.loads(vocabulary))) as encoder:
        for batch in arrays.split_text_batches(batches, _SLICE_BYTES):
            ids = _encode_texts(batch["text"], encoder)
            yield batch.drop_columns("text").append_column("ids", ids)


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def _build_token_lookup(spec: dict) -> pa.Array:
    """Build an id-to-token lookup array, ending in a null sentinel for out-of-range ids."""
    id_to_token = {
        token_id: token for token, token_id in spec["model"]["vocab"].items()
    }
    id_to_token.update(
        {token["id"]: token["content"] for token in spec["added_tokens"]}
    )
    return pa.array(
        [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)],
        pa.string(),
    )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: str
) -> Iterator[pa.RecordBatch]:
    tokens = _build_token_lookup(json.loads(vocabulary))
    is_token = tokens.is_valid().to_numpy(zero_copy_only=False)
    for input_batch in batches:
        for batch in arrays.split_batch(
            input_batch, _list_lengths(input_batch["ids"]), _SLICE_TOKENS
        ):
            ids = (
                batch["ids"]
                .flatten()
                .fill_null(-1)
                .to_numpy()
                .clip(-1, len(tokens) - 1)
            )
            is_known = is_token[ids]
            offsets = arrays.sizes_to_offsets(is_known)[
                arrays.sizes_to_offsets(_list_lengths(batch["ids"]))
            ]
            token_lists = pa.ListArray.from_arrays(
                offsets.astype(np.int32), tokens.take(ids[is_known])
            )
            yield batch.append_column("decoded", pc.binary_join(token_lists, " "))


def _run_steps(batches, vocabulary: Broadcast, steps: Sequence[Callable]):
    """Chain the steps in one task, loading the vocabulary only for non-empty partitions."""
    if (first_batch := next(batches, None)) is not None:
        batches = chain([first_batch], batches)
        for step in steps:
            batches = step(batches, vocabulary.value)
        yield from batches


def _apply_steps(
    df: DataFrame, path: str | None, schema: StructType | str, *steps
) -> DataFrame:
    vocabulary = df.sparkSession.sparkContext.broadcast(
        json.dumps(read_vocabulary(path))
    )
    return df.mapInArrow(
        partial(_run_steps, vocabulary=vocabulary, steps=steps), schema
    )


def encode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` per document, with no truncation, added tokens or padding.

    Null, empty and blank texts produce no ids. See ``corpus`` for other edge cases.
    """
    return _apply_steps(
        select_document_texts(docs),
        vocabulary,
        "doc_id long, ids array<int>",
        _encode_batches,
    )


def decode(encoded_df: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add or replace the ``decoded`` column with the vocabulary's token strings for ``ids``.

    These vocabularies define no decoder, so tokens are space-joined and keep their end-of-word
    suffixes. Special tokens are kept, unknown and null ids are dropped, and null lists give "".
    """
    df = encoded_df.drop("decoded").withColumn(
        "ids", F.col("ids").try_cast("array<int>")
    )
    schema = StructType([*df.schema, StructField("decoded", StringType())])
    return _apply_steps(df, vocabulary, schema, _decode_batches)


def round_trip(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Compute ``decode(encode(docs))`` with one Python process per task instead of two."""
    schema = "doc_id long, ids array<int>, decoded string"
    return _apply_steps(
        select_document_texts(docs),
        vocabulary,
        schema,
        _encode_batches,
        _decode_batches,
    )
