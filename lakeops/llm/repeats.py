"""Maximal repeats of a corpus: strings of a minimum length that start in more than one place.

Places that may repeat are found by anchors (see :mod:`lakeops.llm.anchors`): all occurrences of a long
repeat share an anchor with the bytes around it. For each anchor that occurs more than once the bytes after
it are sorted as in a suffix array, and a stack scan over their common prefixes gives the interval tree. In
each interval the bytes before the anchor are scanned the same way, so every group differs at both ends:
a maximal repeat with all its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeops.llm.anchors import anchors, common, gram_hashes, with_anchors
from lakeops.llm.rows import keyed, same_row
from lakeops.session import shared_dir

GRAM = 32
#: An anchor with more occurrences is not gathered in one task; its windows are counted by hash instead.
GATHERED = 50_000

OCCURRENCES = "doc_id bigint, body bigint, start int, length int, repeat bigint"


def intervals(prefixes: list[int]) -> Iterator[tuple[int, int, int]]:
    """(depth, first, last) of every interval of sorted strings; prefixes[i] is shared by strings i and i + 1."""
    stack: list[tuple[int, int]] = []
    for i, depth in enumerate([*prefixes, -1]):
        first = i
        while stack and stack[-1][0] > depth:
            top, first = stack.pop()
            yield top, first, i
        if depth >= 0 and (not stack or stack[-1][0] < depth):
            stack.append((depth, first))


def maximal_repeats(before: list[bytes], after: list[bytes], least: int) -> Iterator[tuple[int, int, list[int]]]:
    """(bytes before the anchor, bytes from the anchor on, members) of each maximal repeat of ``least`` bytes or more.

    ``before`` is reversed, ``after`` begins with the anchor.
    """
    order = sorted(range(len(after)), key=after.__getitem__)
    shared = [common(after[a], after[b]) for a, b in zip(order, order[1:])]
    for right, lo, hi in intervals(shared):
        inside = sorted(order[lo:hi + 1], key=before.__getitem__)
        lefts = [common(before[a], before[b]) for a, b in zip(inside, inside[1:])]
        if max(lefts) + right < least:
            continue
        for left, first, last in intervals(lefts):
            members = inside[first:last + 1]
            # Members that all go on alike are a longer repeat, which an inner interval reports.
            following = {after[m][right:right + 1] for m in members}
            if left + right >= least and (len(following) > 1 or b"" in following):
                yield left, right, members


def window_keys(raw: bytes, least: int, seed: int) -> np.ndarray:
    """64-bit hash of every window of ``least`` bytes, put together from hashes of shorter grams."""
    b = np.frombuffer(raw, dtype=np.uint8)
    total, at = np.zeros(len(b) - least + 1, dtype=np.uint64), 0
    while at < least:
        size = 1 << ((least - at).bit_length() - 1)
        total = (total ^ (total >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) \
            + gram_hashes(b, size, seed)[at:at + len(total)]
        at += size
    return total.view(np.int64)


def find_repeats(docs: DataFrame, least: int = 200, text: str = "text", inner: bool = True) -> DataFrame:
    """Occurrences of repeats of at least ``least`` UTF-8 bytes: doc_id, body, start, length, repeat.

    ``body`` is the hash of the row's text, so rows that share an id but not a text stay apart; null texts
    have no repeats. ``repeat`` numbers the group by its bytes, and a group lists every place where they occur, also
    inside longer repeats. Strings longer than what surrounds one anchor come as overlapping repeats, and so does
    everything around an anchor of more than :data:`GATHERED` occurrences, in strings of ``least`` bytes.

    ``inner=False`` is for callers that only need to know which bytes repeat: places inside a longer repeat are
    left out, places may come twice, and ``repeat`` is null.
    """
    margin = least - GRAM

    @F.pandas_udf("struct<h:array<bigint>,at:array<int>,before:array<binary>,after:array<binary>>")
    def surroundings(texts: pd.Series, marks: pd.Series) -> pd.DataFrame:
        out = []
        for t, own in zip(texts, marks):
            raw, own = t.encode("utf-8", "replace"), [(m["h"], m["at"]) for m in own if not m["hot"]]
            out.append(([h for h, _ in own], [at for _, at in own], [raw[max(0, at - margin):at][::-1] for _, at in own],
                        [raw[at:at + least] for _, at in own]))
        return pd.DataFrame(out, columns=["h", "at", "before", "after"])

    @F.pandas_udf("struct<k1:array<bigint>,k2:array<bigint>,start:array<int>>")
    def windows(texts: pd.Series, marks: pd.Series) -> pd.DataFrame:
        out = []
        for t, own in zip(texts, marks):
            raw = t.encode("utf-8", "replace")
            near = np.zeros(len(raw) - least + 1, dtype=bool)
            for m in own:
                if m["hot"]:
                    near[max(0, m["at"] - margin):m["at"] + 1] = True
            out.append((*(window_keys(raw, least, seed)[near] for seed in (3, 5)), np.flatnonzero(near).astype(np.int32)))
        return pd.DataFrame(out, columns=["k1", "k2", "start"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in OCCURRENCES.split(", ")]
        held: list[tuple] = []
        out: list[tuple] = []

        def groups(different: list[tuple[bytes, bytes]], alike: dict) -> Iterator[tuple[int, int, list]]:
            for surroundings in different:
                if len(alike[surroundings]) > 1 and sum(map(len, surroundings)) >= least:
                    yield *map(len, surroundings), [surroundings]
            if len(different) > 1:
                for left, right, members in maximal_repeats(*map(list, zip(*different)), least):
                    yield left, right, [different[m] for m in members]

        def close() -> Iterator[pa.RecordBatch]:
            alike: dict[tuple[bytes, bytes], list[tuple]] = {}
            for row in held:
                alike.setdefault(row[4:], []).append(row[1:4])
            reach = dict.fromkeys(alike, (0, 0))
            for left, right, members in groups(list(alike), alike):
                number = None
                if inner:
                    before, after = members[0]
                    repeat = before[:left][::-1] + after[:right]
                    # Only an anchor that the repeat's own bytes determine is there in all its occurrences.
                    if left not in anchors(repeat, GRAM, least)[0]:
                        continue
                    number = int(window_keys(repeat, len(repeat), 3)[0])
                for m in members:
                    was = reach[m]
                    if inner or left > was[0] or right > was[1]:
                        reach[m] = (max(left, was[0]), max(right, was[1]))
                        out.extend((doc, body, at - left, left + right, number) for doc, body, at in alike[m])
                    if len(out) > 50_000:
                        yield batch()
            held.clear()

        def batch() -> pa.RecordBatch:
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64()]
            made = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
            out.clear()
            return made

        for b in batches:
            for row in zip(*(c.to_pylist() for c in b.columns)):
                if held and held[0][0] != row[0]:
                    yield from close()
                held.append(row)
        yield from close()
        if out:
            yield batch()

    shared_dir(docs.sparkSession)
    docs = keyed(docs, text)
    marks = with_anchors(docs, GRAM, least)
    counts = marks.groupBy("h").count().filter("count > 1").select("h", (F.col("count") > GATHERED).alias("hot"))
    own = marks.join(counts, "h").groupBy("doc_id", "body").agg(F.collect_set(F.struct("h", "at", "hot")).alias("marks")).checkpoint()
    marked = same_row(docs, own, "inner")
    gathered = marked.select("doc_id", "body", surroundings("text", "marks").alias("s")) \
        .select("doc_id", "body", F.explode(F.arrays_zip("s.h", "s.at", "s.before", "s.after")).alias("a")) \
        .select("a.h", "doc_id", "body", "a.at", "a.before", "a.after") \
        .repartition("h").sortWithinPartitions("h").mapInArrow(scan, OCCURRENCES)
    hot = marked.filter(F.exists("marks", lambda m: m["hot"])) \
        .select("doc_id", "body", windows("text", "marks").alias("s")) \
        .select("doc_id", "body", F.explode(F.arrays_zip("s.k1", "s.k2", "s.start")).alias("w")) \
        .select("doc_id", "body", "w.k1", "w.k2", "w.start")
    again = hot.groupBy("k1", "k2").count().filter("count > 1").select("k1", "k2")
    found = gathered.unionByName(hot.join(again, ["k1", "k2"]).select(
        "doc_id", "body", "start", F.lit(least).alias("length"), F.col("k1").alias("repeat")))
    # Several anchors inside a repeat each report it.
    return found.distinct() if inner else found


def without_repeats(docs: DataFrame, least: int = 200, text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, ``removed`` (runs of bytes inside any repeat) and ``kept``, the other bytes.

    All occurrences go, the first included. Null texts count as empty; exact copies of ``least`` bytes or more vanish.
    """
    @F.pandas_udf("array<struct<start:int,end:int>>")
    def runs(spans: pd.Series) -> pd.Series:
        def merge(own: list[dict]) -> list[dict]:
            done: list[dict] = []
            for start, end in sorted((s["start"], s["end"]) for s in own):
                if done and start <= done[-1]["end"]:
                    done[-1]["end"] = max(end, done[-1]["end"])
                else:
                    done.append({"start": start, "end": end})
            return done
        return spans.map(merge)

    @F.pandas_udf("binary")
    def cut(texts: pd.Series, removed: pd.Series) -> pd.Series:
        def rest(t: str | None, gone: list[dict] | None) -> bytes | None:
            if t is None or gone is None:
                return None
            raw = t.encode("utf-8", "replace")
            edges = [0, *(e for g in gone for e in (g["start"], g["end"])), len(raw)]
            return b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
        return pd.Series([rest(t, g) for t, g in zip(texts, removed)], dtype=object)

    found = find_repeats(docs, least, text, inner=False).groupBy("doc_id", "body") \
        .agg(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end"))).alias("spans")) \
        .select("doc_id", "body", runs("spans").alias("removed"))
    rows = same_row(keyed(docs, text), found, "left")
    touched = F.when(F.col("removed").isNotNull(), F.col("text"))
    return rows.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).alias("n_bytes"),
                       F.coalesce("removed", F.array()).alias("removed"),
                       F.coalesce(cut(touched, "removed"), F.coalesce("text", F.lit("")).cast("binary")).alias("kept"))
