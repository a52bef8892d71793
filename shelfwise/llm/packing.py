"""Packing of tokenized documents into training sequences of one length.

Documents longer than a sequence are first cut into full sequences.  The rest
goes best-fit decreasing: longest piece first, each into the open sequence that
it fills most tightly, found by a segment tree over remaining capacities.
Tasks pack their own share of the pieces, which arrive sorted, so a task holds
a batch of rows and the room left in its sequences, never its pieces.

Defined results: NULL text counts as empty, and an empty document is its end
token alone; rows that repeat a doc_id are packed one by one; extra columns of
``documents`` are ignored.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Words whose ids a task remembers before it starts afresh.
_REMEMBERED_WORDS = 300_000


#: How a byte-level BPE splits a text before merging bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _bytes_of_symbols() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one visible character: itself
    where it is visible in Latin-1, else the next one from code point 256."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordCachedTokenizer:
    """Token ids of whole texts under a byte-level BPE definition, with the ids
    of frequent words remembered.

    Such a BPE never merges across a space that a visible character follows, so
    a text can be cut there and tokenized word by word.  Texts that hold a
    special token's own string, or other white space after a space, are
    tokenized as a whole."""

    def __init__(self, definition: str):
        self._definition = definition
        content = json.loads(definition)
        if content["model"]["type"] != "BPE" or (content["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError("the tokenizer has to be a byte-level BPE")
        symbols = _bytes_of_symbols()
        self._special = [t["content"] for t in content["added_tokens"]]
        ranks = {
            bytes(symbols[c] for c in token): rank
            for token, rank in content["model"]["vocab"].items()
            if token not in self._special
        }
        self._encode = tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._words: dict[str, bytes] = {}

    @cached_property
    def _whole(self) -> Tokenizer:
        """Only built for the first text that needs it, since it takes much memory."""
        return Tokenizer.from_str(self._definition)

    def ids(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        first, *rest = text.split(" ")
        if any(t in text for t in self._special) or any(not w or w[0].isspace() for w in rest):
            return _packed(self._whole.encode(text, add_special_tokens=False).ids)
        known = self._words
        if len(known) > _REMEMBERED_WORDS:
            known.clear()
        for word in rest:
            if word not in known:
                known[word] = _packed(self._encode(" " + word))
        return _packed(self._encode(first)) + b"".join([known[w] for w in rest])


class OpenSequences:
    """Sequences with room left, by remaining capacity."""

    def __init__(self, size: int):
        self.size = size
        self._leaves = 1 << size.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._at: list[list[int]] = [[] for _ in range(size + 1)]
        self._opened = 0

    def _add(self, capacity: int, change: int) -> None:
        node = self._leaves + capacity
        while node:
            self._counts[node] += change
            node >>= 1

    def _tightest(self, length: int) -> int | None:
        """The smallest remaining capacity of at least ``length``."""
        node = self._leaves + length
        while not self._counts[node]:
            while node & 1:  # nothing to the right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._counts[2 * node] else 2 * node + 1
        return node - self._leaves

    def place(self, length: int) -> tuple[int, int]:
        """Put a piece into the tightest sequence; its number and the offset."""
        capacity = self._tightest(length)
        if capacity is None:
            capacity, sequence = self.size, self._opened
            self._opened += 1
        else:
            sequence = self._at[capacity].pop()
            self._add(capacity, -1)
        left = capacity - length
        if left:
            self._at[left].append(sequence)
            self._add(left, 1)
        return sequence, self.size - capacity


def token_pieces(documents: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenize whole texts and cut them into pieces of at most ``size`` ids.

    ``tokenizer`` is the definition itself (the JSON text), not a path, since
    executors may not see the files of the Spark driver.  Columns: doc_id,
    start, length, doc_tokens, and ids as little-endian 32-bit integers."""
    end = _packed([end_id])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordCachedTokenizer(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = words.ids(text or "") + end
                n = len(ids) // 4
                rows += [(doc_id, s, min(size, n - s), n, ids[4 * s : 4 * (s + size)]) for s in range(0, n, size)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(
        cut, f"doc_id {kind}, start long, length long, doc_tokens long, ids binary"
    )


def pack(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """Add sequence_id and offset: each piece's place in the sequences of
    ``size`` ids.  Offsets are gapless from 0."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Like Spark's own increasing ids: the task in the upper bits.
        first = TaskContext.get().partitionId() << 33
        opened = OpenSequences(size)
        for batch in batches:
            places = np.array([opened.place(n) for n in batch["length"]], np.int64).reshape(-1, 2)
            yield batch.assign(sequence_id=first + places[:, 0], offset=places[:, 1])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = F.xxhash64("doc_id", "start", "ids")
    return (
        pieces.repartition(dealt)
        .sortWithinPartitions(F.col("length").desc(), dealt)
        .mapInPandas(place, f"{schema}, sequence_id long, offset long")
    )
