"""Byte-level byte-pair encoding of texts with a given rank file, and decoding.

Spark splits the texts; each task merges every distinct word it meets once, by rank, and looks the others up.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.text_arrays import gathered

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORDS_KEPT = 200_000
UNITS_AT_ONCE = 1 << 18  # words or tokens, beyond which only a single text goes


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and rank from a file with a base64 token and its rank on each line."""
    pairs = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ranks of the tokens left after merging, again and again, the leftmost neighbours of the lowest rank."""
    if word in ranks:
        return [ranks[word]]
    n = len(word)
    after, before = list(range(1, n + 1)), list(range(-1, n))  # neighbours of the token that begins at each byte
    queue = [(ranks[word[i : i + 2]], i, i + 2) for i in range(n - 1) if word[i : i + 2] in ranks]
    heapq.heapify(queue)
    while queue:
        _, i, end = heapq.heappop(queue)
        middle = after[i]
        if not middle or middle == n or after[middle] != end:
            continue  # one of the two has been merged otherwise
        after[i], after[middle], before[end] = end, 0, i
        if end < n and (rank := ranks.get(word[i : after[end]])) is not None:
            heapq.heappush(queue, (rank, i, after[end]))
        if i and (rank := ranks.get(word[before[i] : end])) is not None:
            heapq.heappush(queue, (rank, before[i], end))
    out, i = [], 0
    while i < n:
        out.append(ranks[word[i : after[i]]])
        i = after[i]
    return out


def _fields(df: DataFrame) -> str:
    return "".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}, " for f in df.schema)


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``token_ids``, an array of ints; empty for NULL and empty texts. A column of that name goes.

    Each match of the split pattern is encoded by itself, without special tokens. ``ranks`` must hold all 256 bytes.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    words = F.regexp_extract_all(F.coalesce(F.col(text_col), F.lit("")), F.lit("(?U)" + SPLIT_PATTERN), F.lit(0))
    docs = docs.drop(*[c for c in docs.columns if c.lower() in ("token_ids", "_words")]).withColumn("_words", words)
    docs = docs if keep_text else docs.drop(text_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, known = shared.value, {}
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            words = column.flatten()
            ends = np.concatenate(([0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))))
            i = 0
            while i < batch.num_rows:
                j = max(i + 1, int(np.searchsorted(ends, ends[i] + UNITS_AT_ONCE, "right")) - 1)
                coded = words.slice(ends[i], ends[j] - ends[i]).dictionary_encode()
                found = []
                for word in coded.dictionary.to_pylist():
                    if (ids := known.get(word)) is None:
                        ids = known[word] = array("i", merge_word(word.encode(), ranks)).tobytes()
                    found.append(ids)
                if len(known) > WORDS_KEPT:
                    known = {}
                own = coded.indices.to_numpy()
                lengths = np.array([len(f) // 4 for f in found], np.int64)
                total = np.concatenate(([0], np.cumsum(lengths[own])))
                values = gathered(np.frombuffer(b"".join(found), np.int32), (np.cumsum(lengths) - lengths)[own], lengths[own])
                token_ids = pa.ListArray.from_arrays(pa.array(total[ends[i : j + 1] - ends[i]].astype(np.int32)), pa.array(values))
                yield pa.RecordBatch.from_arrays([*(c.slice(i, j - i) for c in batch.columns[:-1]), token_ids], names=[*batch.schema.names[:-1], "token_ids"])
                i = j

    return docs.mapInArrow(encode, _fields(docs.drop("_words")) + "token_ids array<int>")


def decode_tokens(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids") -> DataFrame:
    """``encoded`` with ``decoded``, the bytes of its tokens one after the other. A column of that name goes."""
    tokens = sorted(ranks, key=ranks.get)
    numbers = np.array([ranks[t] for t in tokens], np.int64)
    lengths, begins = np.zeros(numbers.max() + 1, np.int64), np.zeros(numbers.max() + 1, np.int64)
    lengths[numbers] = [len(t) for t in tokens]
    begins[numbers] = np.cumsum(lengths[numbers]) - lengths[numbers]
    shared = encoded.sparkSession.sparkContext.broadcast((np.frombuffer(b"".join(tokens), np.uint8), begins, lengths))
    encoded = encoded.drop(*[c for c in encoded.columns if c.lower() == "decoded"])
    place = encoded.columns.index(ids_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, begins, lengths = shared.value
        for batch in batches:
            column = batch.column(place)
            ids = column.flatten().to_numpy(zero_copy_only=False)
            ends = np.concatenate(([0], np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))).astype(np.int64)
            i = 0
            while i < batch.num_rows:
                j = max(i + 1, int(np.searchsorted(ends, ends[i] + UNITS_AT_ONCE, "right")) - 1)
                own = ids[ends[i] : ends[j]]
                size = lengths[own]
                text = gathered(data, begins[own], size)
                at = np.concatenate(([0], np.cumsum(size)))[ends[i : j + 1] - ends[i]].astype(np.int32)
                decoded = pa.Array.from_buffers(pa.binary(), j - i, [None, pa.py_buffer(at), pa.py_buffer(text)])
                yield pa.RecordBatch.from_arrays([*(c.slice(i, j - i) for c in batch.columns), decoded], names=[*batch.schema.names, "decoded"])
                i = j

    return encoded.mapInArrow(decode, _fields(encoded) + "decoded binary")
