"""Removal of exact copies by an exchange of Golomb-coded fingerprints.

Each task sorts the 64-bit fingerprints of its texts and sends every owner of a
hash range the gaps between them, Golomb-coded, which takes a few bytes a text.
The owners answer with a bitmap of the slots in their range that hold a repeated
fingerprint.  All bitmaps together have a fixed size, so every task gets them all.
Only texts in marked slots are shuffled; grouping them by their bytes
settles which are equal.  Where very many texts have copies, more unique texts
share marked slots and are shuffled too; the result stays the same.

Defined results: a NULL text counts as empty; texts are equal if their bytes are;
of equal texts the row with the largest doc_id stays, and where a doc_id repeats,
all its rows count and share one verdict; a group without any doc_id has a NULL
keep_id; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.joining import join_side

#: Owners of hash ranges and slots in all bitmaps together, as powers of two: a
#: thousand owners, and 16 MB of bitmaps.
_OWNER_BITS, _SLOT_BITS = 10, 27
_RANGE_BITS = 64 - _OWNER_BITS


def golomb_coded(gaps: np.ndarray) -> tuple[int, bytes]:
    """Code non-negative numbers: the parameter k, and each number's upper bits in
    unary and its lower k bits in binary.  (A Golomb code whose divisor is the
    power of two nearest to the mean gap.)"""
    k = max(0, int(np.log2(gaps.mean() + 1))) if len(gaps) else 0
    unary = (gaps >> k).astype(np.int64)
    ends = np.cumsum(unary + 1 + k)
    bits = np.zeros(ends[-1] if len(gaps) else 0, np.uint8)
    begins = ends - k - 1
    bits[begins] = 1
    for i in range(k):
        bits[begins + 1 + i] = (gaps >> (k - 1 - i)) & 1
    return k, np.packbits(bits).tobytes()


def golomb_decoded(k: int, coded: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that ``golomb_coded`` was given."""
    bits = np.unpackbits(np.frombuffer(coded, np.uint8))
    ones = np.flatnonzero(bits)
    begins, at = np.empty(n, np.int64), 0
    following = np.searchsorted(ones, ones + k, side="right")
    for i in range(n):
        begins[i] = ones[at]
        at = following[at]
    numbers = np.diff(begins, prepend=-k - 1) - k - 1
    for i in range(k):
        numbers = numbers << 1 | bits[begins + 1 + i]
    return numbers


def _sent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A task's fingerprints, coded for each owner.  More than two equal ones tell
    no more than two."""
    hashes = [batch["hash"].to_numpy().view(np.uint64) for batch in batches]
    values, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]), return_counts=True)
    values = np.repeat(values, np.minimum(counts, 2))
    owners, starts = np.unique(values >> np.uint64(_RANGE_BITS), return_index=True)
    rows = []
    for owner, mine in zip(owners, np.split(values, starts[1:]), strict=False):
        within = (mine & np.uint64((1 << _RANGE_BITS) - 1)).astype(np.int64)
        rows.append((int(owner), len(mine), *golomb_coded(np.diff(within, prepend=0))))
    yield pd.DataFrame(rows, columns=["owner", "n", "k", "coded"])


def _answered(lists: pd.DataFrame) -> pd.DataFrame:
    """The owner's bitmap of slots with a repeated fingerprint, in words of 64."""
    values = np.sort(np.concatenate([np.cumsum(golomb_decoded(r.k, r.coded, r.n)) for r in lists.itertuples()]))
    repeated = values[1:][values[1:] == values[:-1]]
    slots = np.zeros(1 << (_SLOT_BITS - _OWNER_BITS), np.uint8)
    slots[repeated >> (_RANGE_BITS - _SLOT_BITS + _OWNER_BITS)] = 1
    words = np.packbits(slots, bitorder="little").view(np.int64)
    return pd.DataFrame({"owner": lists["owner"].iloc[:1], "words": [words]})


def _suspects(texts: DataFrame) -> DataFrame:
    """The rows whose fingerprint lies in a slot that the owners marked."""
    lists = texts.select("hash").mapInPandas(_sent, "owner int, n int, k int, coded binary")
    bitmaps = lists.groupBy("owner").applyInPandas(_answered, "owner int, words array<long>")
    owner = F.shiftrightunsigned("hash", _RANGE_BITS).cast("int")
    slot = F.shiftrightunsigned("hash", 64 - _SLOT_BITS).bitwiseAND((1 << (_SLOT_BITS - _OWNER_BITS)) - 1).cast("int")
    placed = texts.select("*", owner.alias("owner"), slot.alias("slot"))
    # The bitmaps hold at most 2 ** _SLOT_BITS bits.
    marked = placed.join(F.broadcast(bitmaps), "owner")
    return marked.where(F.bit_get(F.get("words", F.shiftright("slot", 6)), F.col("slot") % 64) == 1)


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, keep_id (the largest doc_id with the same text),
    group_size, kept, and text_sha256."""
    text = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", text.alias("text"), F.xxhash64(text).alias("hash"))
    digest = F.sha2(F.col("text").cast("binary"), 256)
    # Grouped by the whole text; the digest only carries the verdict back.
    groups = (
        _suspects(texts)
        .groupBy("text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .select(digest.alias("text_sha256"), "keep_id", "group_size")
    )
    return (
        texts.select("doc_id", digest.alias("text_sha256"))
        .join(join_side(groups), "text_sha256", "left")
        .select(
            "doc_id",
            F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            "text_sha256",
        )
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )
