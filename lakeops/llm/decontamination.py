"""Benchmark passages in training texts, found by one automaton over all benchmark windows.

Both sides are normalised alike: ASCII letters in lower case, words of ASCII letters, digits and
non-ASCII characters. A window is ten consecutive words of a benchmark item, or the whole item if it
is shorter. A document word inside any occurrence of a window is hit.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeops.llm.grams import WORD_BYTES
from lakeops.llm.rows import keyed
from lakeops.session import shared_dir

WINDOW = 10
#: Characters of benchmark text that one automaton holds, at some 350 bytes each; a larger benchmark takes several scans.
AUTOMATON_CHARS = 1_500_000
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")

HITS = "struct<n_words:bigint,hits:array<struct<item_id:string,first:int,last:int,start:int,end:int>>>"


def words(text: str | None) -> list[bytes]:
    """Normalised words as UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


def windows(text: str | None) -> set[str]:
    """Windows of a benchmark item as the automaton sees them: one character per byte, spaces around words."""
    w = words(text)
    return {(b" " + b" ".join(w[i:i + WINDOW]) + b" ").decode("latin-1") for i in range(max(1, len(w) - WINDOW + 1))} \
        if w else set()


def build(items: list[tuple[str | None, str | None]]) -> ahocorasick.Automaton:
    owners: dict[str, set] = {}
    for item_id, text in items:
        for window in windows(text):
            owners.setdefault(window, set()).add(item_id)
    found = ahocorasick.Automaton()
    for window, ids in owners.items():
        found.add_word(window, (window.count(" ") - 1, sorted(ids, key=lambda i: (i is None, i))))
    found.make_automaton()
    return found


def find_passages(text: str | None, benchmark: ahocorasick.Automaton) -> dict:
    """Word count and maximal runs of hit words per item, with their offsets in the original text."""
    w = words(text)
    if not w or not len(benchmark):
        return {"n_words": len(w), "hits": []}
    flat = b" " + b" ".join(w) + b" "
    found = list(benchmark.iter(flat.decode("latin-1")))
    if not found:
        return {"n_words": len(w), "hits": []}
    spaces = np.flatnonzero(np.frombuffer(flat, dtype=np.uint8) == 0x20)
    lasts = np.searchsorted(spaces, [end for end, _ in found]) - 1
    runs: dict[str | None, list[list[int]]] = {}
    for last, first, owners in sorted((int(last), int(last) - size + 1, n) for n, (last, (_, (size, _)))
                                      in enumerate(zip(lasts, found))):
        for item in found[owners][1][1]:
            mine = runs.setdefault(item, [])
            while mine and first <= mine[-1][1] + 1:
                first = min(first, mine.pop()[0])
            mine.append([first, last])
    places = [m.span() for m in WORD.finditer(text)]
    return {"n_words": len(w), "hits": [
        {"item_id": item, "first": a, "last": b, "start": places[a][0], "end": places[b][1]}
        for item, mine in runs.items() for a, b in mine]}


def scanner(shared: Broadcast):
    """Column function that searches texts for the windows of a shared automaton."""
    @F.pandas_udf(HITS)
    def scan(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([find_passages(t, shared.value) for t in texts], columns=["n_words", "hits"])

    return scan


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` (with doc_id) and ``n_words`` and ``hits``: for each item found, runs of hit words and their offsets.

    ``benchmark`` has item_id and text. Null texts have no words on either side; rows without an
    item id still hit, with a null id. Columns of ``docs`` that are called n_words or hits are replaced.

    The automaton travels to the executors, so its size is bounded. A benchmark above :data:`AUTOMATON_CHARS` is split by
    item and the texts are scanned part by part. What each further part finds is written to shared storage before the
    next one is built, so a worker never holds two.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").filter(F.col("text").isNotNull()).distinct()
    size = items.agg(F.coalesce(F.sum(F.length("text") + 1), F.lit(0))).first()[0]
    parts = max(1, -(-int(size) * 3 // (2 * AUTOMATON_CHARS))) if size > AUTOMATON_CHARS else 1
    sc = docs.sparkSession.sparkContext

    def shared(part: int) -> Broadcast:
        chosen = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        return sc.broadcast(build([tuple(r) for r in chosen.collect()]))

    further = None
    for part in range(1, parts):
        shared_dir(docs.sparkSession)
        automaton = shared(part)
        found = keyed(docs, text).select("doc_id", "body", scanner(automaton)("text")["hits"].alias("more")) \
            .filter(F.size("more") > 0).dropDuplicates(["doc_id", "body"]).checkpoint()
        automaton.destroy()
        further = found if further is None else further.unionAll(found)
    out = docs.withColumn("__found", scanner(shared(0))(F.col(text))) \
        .withColumns({"n_words": F.col("__found.n_words"), "hits": F.col("__found.hits")}).drop("__found")
    if further is None:
        return out
    further = further.groupBy("doc_id", "body").agg(F.flatten(F.collect_list("more")).alias("__more")) \
        .withColumnsRenamed({"doc_id": "__id", "body": "__body"})
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64(text) == F.col("__body"))
    return out.join(further, same, "left").withColumn("hits", F.concat("hits", F.coalesce("__more", F.array()))).drop("__id", "__body", "__more")
