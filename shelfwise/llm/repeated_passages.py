"""Removal of long byte strings that occur more than once in the corpus.

A string of 400 bytes has an anchor: the position of the smallest hash in its
first part.  Equal strings have equal anchors and equal bytes after them, so only
anchors whose following bytes occur twice can lie in repeated strings.  All
strings of one anchor share one stretch of text, its context.

Where contexts differ, a merge sort decides: tasks sort the contexts by the bytes
from the anchor on, exchange these sorted suffixes front-coded, and merge the
runs with loser trees that compare strings only beyond their known common prefix.
The common prefixes of neighbours, together with the bytes before the anchors,
tell which strings occur again.  An anchor with very many contexts is divided
among tasks by ranges of its sorted suffixes; strings that may go on beyond a range
are counted over all of them.

Defined results: texts are UTF-8 bytes, NULL is empty; strings never cross
documents and are judged on the input; rows that repeat a document are documents
that repeat each other; extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.joining import join_side

LENGTH = 400
#: Hashes among which the anchor is the smallest, bytes of each, and bytes after
#: the anchor that surely belong to the string.  More choices give fewer anchors.
_CHOICES, _GRAM, _SURE = 256, 16, 128
#: Contexts that are drawn for each range of a divided anchor, to find its ends.
_DRAWN = 16
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BYTE_HASHES = np.random.default_rng(3).integers(0, 2**63, 256, dtype=np.uint64)


def _anchors(text: str | None) -> tuple[np.ndarray, ...]:
    """Per anchor: its place, and hashes of the sure bytes and of the whole
    context.  A place is one number: the anchor's position and, in eight bits
    each, how far before it the first and the last of its strings start."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    if len(raw) < LENGTH:
        return tuple(np.zeros((3, 0), np.int64))
    hashes, factor, n = _BYTE_HASHES[raw], _FACTOR, 1
    while n < 2 * _SURE:
        if n == _GRAM:
            grams = hashes ^ (hashes >> np.uint64(31))
        if n == _SURE:
            sure = hashes
        hashes = hashes[:-n] * factor + hashes[n:]
        factor, n = np.multiply(factor, factor, dtype=np.uint64), 2 * n
    # The position in the lower half makes the leftmost of equal hashes win.
    least = ((grams * _FACTOR) & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    n = 1
    while n < _CHOICES:
        least, n = np.minimum(least[:-n], least[n:]), 2 * n
    anchor = (least[: len(raw) - LENGTH + 1] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.append(first[1:], len(anchor)) - 1
    at = anchor[first]
    context = (at - first).astype(np.uint64) * np.uint64(1009) + (last - first).astype(np.uint64)
    # Three stretches of twice the sure bytes cover every context.
    for part in (first, first + LENGTH - 2 * _SURE, last + LENGTH - 2 * _SURE):
        context = (context ^ (context >> np.uint64(29))) * _FACTOR + hashes[part]
    return at << 16 | (at - first) << 8 | (at - last), sure[at].view(np.int64), context.view(np.int64)


def _common_prefix(a: bytes, b: bytes, known: int) -> int:
    """The length of the common prefix, of which ``known`` bytes are known."""
    end = min(len(a), len(b))
    if a[known:end] == b[known:end]:
        return end
    step = known
    while a[step : step + 32] == b[step : step + 32]:
        step += 32
    while a[step] == b[step]:
        step += 1
    return step


def front_coded(strings: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Per sorted string: its common prefix with the one before, and the rest."""
    shared = [0, *(_common_prefix(a, b, 0) for a, b in zip(strings, strings[1:], strict=False))][: len(strings)]
    return shared, [s[n:] for s, n in zip(strings, shared, strict=True)]


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, int, bytes]]:
    """Merge front-coded sorted runs with a loser tree: (run, index, common
    prefix with the string before, string).

    Each run's head keeps its common prefix with the last string given out.  Of
    two heads the one with the longer prefix is smaller; only equal prefixes are
    compared further, from there on."""
    k = 1 << max(0, len(runs) - 1).bit_length()
    heads: list[bytes | None] = [rests[0] if rests else None for _, rests in runs] + [None] * (k - len(runs))
    shared, index, losers = [0] * k, [0] * k, [0] * k

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser, whose prefix is then that with the winner."""
        x, y = heads[a], heads[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        common = _common_prefix(x, y, shared[a])
        winner, loser = (a, b) if x[common:] <= y[common:] else (b, a)
        shared[loser] = common
        return winner, loser

    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if k > 1 else 0
    while heads[best] is not None:
        string = heads[best]
        yield best, index[best], shared[best], string
        index[best] += 1
        prefixes, rests = runs[best]
        if index[best] < len(rests):
            shared[best] = prefixes[index[best]]
            heads[best] = string[: shared[best]] + rests[index[best]]
        else:
            heads[best] = None
        node = (k + best) >> 1
        while node:
            best, losers[node] = play(best, losers[node])
            node >>= 1


def _repeated(runs: pd.DataFrame, ends: tuple[bytes, bytes] = (b"", b"")) -> pd.DataFrame:
    """Merge the runs of one bucket; per context, the first and last distance
    before the anchor of strings that occur in another context.

    ``ends`` are the strings between this range of suffixes and its neighbours.
    Strings that share enough with them may occur there too: each is given once,
    with a hash of it in the column string."""
    merged = list(merge_runs([(list(p), list(r)) for p, r in zip(runs["shared"], runs["rests"], strict=True)]))
    pick = lambda column: [runs[column].iloc[run][i] for run, i, _, _ in merged]
    context = np.array(pick("context"), np.int64)
    shared = np.array([n for _, _, n, _ in merged])
    nearest, farthest = np.array(pick("nearest")), np.array(pick("farthest"))
    before = np.zeros((len(merged), _CHOICES), np.uint8)
    for row, left in zip(before, pick("before"), strict=True):
        row[: len(left)] = np.frombuffer(left, np.uint8)[::-1]
    # Sorted strings share with an end what all between them share.
    below = np.minimum.accumulate([_common_prefix(ends[0], merged[0][3], 0), *shared[1:]])
    above = np.minimum.accumulate([_common_prefix(ends[1], merged[-1][3], 0), *shared[:0:-1]])[::-1]
    beyond = []
    again = np.zeros((len(merged), _CHOICES + 1), bool)
    left = np.zeros(len(merged), np.uint64)
    for distance in range(_CHOICES):
        if distance:
            left = left * _FACTOR + _BYTE_HASHES[before[:, distance - 1]]
        own = np.flatnonzero((nearest <= distance) & (distance <= farthest))
        block = np.cumsum(shared < LENGTH - distance).astype(np.uint64)
        _, which, count = np.unique((left * _FACTOR ^ block)[own], return_inverse=True, return_counts=True)
        again[own, distance] = count[which] > 1
        length = LENGTH - distance
        reaching = own[np.maximum(below, above)[own] >= length]
        if len(reaching):
            low, high = (np.uint64(xxhash.xxh3_64_intdigest(end[:length])) for end in ends)
            names = left[reaching] * _FACTOR ^ np.where(below[reaching] >= length, low, high)
            names, first = np.unique(names, return_index=True)
            beyond.append(pd.DataFrame({"context": context[reaching[first]], "near": distance, "far": distance, "string": names.view(np.int64)}))
    edges = np.diff(again.astype(np.int8), axis=1, prepend=0)
    row, start = np.nonzero(edges == 1)
    _, end = np.nonzero(edges == -1)
    within = pd.DataFrame({"context": context[row], "near": start, "far": end - 1, "string": pd.NA})
    return pd.concat([frame.astype("Int64") for frame in (within, *beyond)])


def _suffix(raw: bytes, place: int) -> bytes:
    """The bytes from an anchor to the end of its last string."""
    at = place >> 16
    return raw[at : at - (place & 255) + LENGTH]


def range_ends(contexts: DataFrame, texts: DataFrame, most: int) -> dict[int, list[tuple[bytes, int]]]:
    """Per anchor with more than ``most`` contexts, the suffixes, each with its
    context, that divide them into ranges of about ``most``."""
    large = contexts.groupBy("sure").agg(F.count("*").alias("n")).where(F.col("n") > most).checkpoint()
    if large.isEmpty():
        return {}
    share = F.pmod(F.xxhash64("context"), F.lit(most)) < _DRAWN
    drawn = contexts.join(join_side(large), "sure").where(share).select("sure", "context", "example.*")

    def suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_suffix(text.encode("utf-8", "replace"), place) for text, place in zip(batch["text"], batch["place"], strict=True)]
            yield batch[["sure", "context"]].assign(suffix=found)

    def ends(anchor: pd.DataFrame) -> pd.DataFrame:
        return anchor.sort_values(["suffix", "context"]).iloc[_DRAWN::_DRAWN]

    rows = texts.join(join_side(drawn), "key").select("sure", "context", "place", "text")
    rows = rows.mapInPandas(suffixes, "sure long, context long, suffix binary")
    found: dict[int, list[tuple[bytes, int]]] = {}
    for row in rows.groupBy("sure").applyInPandas(ends, "sure long, context long, suffix binary").collect():
        found.setdefault(row.sure, []).append((bytes(row.suffix), row.context))
    return {sure: sorted(set(own)) for sure, own in found.items()}


def _over_ranges(strings: DataFrame) -> DataFrame:
    """Of strings at the ends of ranges, those in several ranges, as first and
    last distance per context."""
    again = strings.groupBy("string").agg(F.collect_list(F.struct("context", "near")).alias("found")).where(F.size("found") > 1)
    again = again.select(F.inline("found")).distinct()
    run = F.col("near") - F.row_number().over(Window.partitionBy("context").orderBy("near"))
    return again.withColumn("run", run).groupBy("context", "run").agg(F.min("near").alias("first"), F.max("near").alias("far")).select("context", F.col("first").alias("near"), "far")


def _without(text: str | None, starts: list[tuple[int, int]]) -> tuple[int, int, int, str, str]:
    """Bytes, bytes removed, removed runs, the hash of the rest, and the rest as
    text, without characters of which a part was removed."""
    raw = (text or "").encode("utf-8", "replace")
    kept, at, removed, runs = [], 0, 0, 0
    for first, last in sorted(starts):
        end = last + LENGTH
        if first > at or not runs:
            kept.append(raw[at:first])
            runs, removed, at = runs + 1, removed + end - first, end
        elif end > at:
            removed, at = removed + end - at, end
    kept.append(raw[at:])
    rest = "".join(part.decode("utf-8", "ignore") for part in kept)
    return len(raw), removed, runs, hashlib.sha256(b"".join(kept)).hexdigest(), rest


def remove_repeated(documents: DataFrame, most: int = 20_000) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and text, which
    is what is left.  About ``most`` differing contexts are merged in one piece."""
    texts = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")

    def anchored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([_anchors(text) for text in batch["text"]], columns=["place", "sure", "context"])
            yield found.assign(key=batch["key"].to_numpy())

    # One row per document takes a third of the room of one per anchor.
    anchors = texts.select("key", "text").mapInPandas(anchored, "place array<long>, sure array<long>, context array<long>, key long")
    anchors = anchors.checkpoint().select("key", F.inline(F.arrays_zip("place", "sure", "context")))
    repeated = anchors.groupBy("sure").agg(F.count("*").alias("n")).where("n > 1").select("sure")
    found = anchors.join(join_side(repeated, 1_000_000), "sure").checkpoint()
    contexts = found.groupBy("sure", "context").agg(F.count("*").alias("n"), F.min(F.struct("key", "place")).alias("example")).checkpoint()
    mixed = contexts.groupBy("sure").agg(F.count("*").alias("n")).where("n > 1").select("sure")
    places = contexts.join(join_side(mixed), "sure").select("example.*", "sure", "context")
    places = places.groupBy("key").agg(F.collect_list(F.struct("place", "sure", "context")).alias("places"))
    n_buckets = contexts.count() // most + 1
    divided = range_ends(contexts, texts.select("key", "text"), most)
    first_bucket, ends = {}, {}
    for sure, own in divided.items():
        first_bucket[sure] = n_buckets + len(ends)
        strings = [b"", *(suffix for suffix, _ in own), b""]
        ends |= {first_bucket[sure] + i: pair for i, pair in enumerate(zip(strings, strings[1:], strict=False))}

    def sorted_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            buckets: dict[int, list[tuple]] = {}
            for text, places in zip(batch["text"], batch["places"], strict=True):
                raw = text.encode("utf-8", "replace")
                for p in places:
                    at, farthest, nearest = p["place"] >> 16, p["place"] >> 8 & 255, p["place"] & 255
                    suffix = (_suffix(raw, p["place"]), p["context"], raw[at - farthest : at], nearest, farthest)
                    sure = p["sure"]
                    bucket = first_bucket[sure] + bisect(divided[sure], suffix[:2]) if sure in divided else sure % n_buckets
                    buckets.setdefault(bucket, []).append(suffix)
            for bucket, suffixes in buckets.items():
                suffixes.sort()
                strings, context, before, nearest, farthest = map(list, zip(*suffixes, strict=True))
                shared, rests = front_coded(strings)
                yield pd.DataFrame([(bucket, shared, rests, context, before, nearest, farthest)])

    runs = (
        texts.select("key", "text")
        .join(places, "key")
        .select("text", "places")
        .mapInPandas(sorted_runs, "bucket long, shared array<int>, rests array<binary>, context array<long>, before array<binary>, nearest array<int>, farthest array<int>")
    )

    def merged(bucket: pd.DataFrame) -> pd.DataFrame:
        return _repeated(bucket, ends.get(bucket["bucket"].iloc[0], (b"", b"")))

    partly = runs.groupBy("bucket").applyInPandas(merged, "context long, near long, far long, string long")
    if divided:
        partly = partly.checkpoint()
        over = _over_ranges(partly.where("string is not null"))
        partly = partly.where("string is null").select("context", "near", "far").union(over)
    else:
        partly = partly.drop("string")
    wholly = contexts.where("n > 1").select("context", F.lit(0).alias("near"), F.lit(_CHOICES).alias("far"))
    at = F.shiftright("place", 16)
    farthest, nearest = F.shiftright("place", 8).bitwiseAND(F.lit(255)), F.col("place").bitwiseAND(F.lit(255))
    starts = found.join(join_side(partly.union(wholly)), "context").select(
        "key", (at - F.least(farthest, "far")).alias("first"), (at - F.greatest(nearest, "near")).alias("last")
    )
    starts = starts.groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("starts"))

    def cleaned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                _without(text, [] if starts is None else [(s["first"], s["last"]) for s in starts])
                for text, starts in zip(batch["text"], batch["starts"], strict=True)
            ]
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True), pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])], axis=1)

    return (
        texts.join(starts, "key", "left")
        .select(F.col("doc_id").cast("string"), "text", "starts")
        .mapInPandas(cleaned, "doc_id string, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string")
        .withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType))
    )
