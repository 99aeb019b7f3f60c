"""Ranked lexical search of many queries at once, counting their terms straight from the texts.

One automaton holds the terms of all items, each with a boundary on both sides, so a scan of a text yields how
often each term occurs as a whole word. A first scan adds up in how many documents each term occurs. A second one
scores every document for every item and keeps each task's best, so neither an index nor a text is ever shuffled.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeops.llm.decontamination import words
from lakeops.session import shared_dir

#: Pairs of item and term that one automaton serves; a larger set of items is searched part by part.
PAIRS = 500_000
#: Keys of a count that are no terms: documents with any term, and all their terms with repeats.
DOCUMENTS, LENGTH = -2, -1


def holders_of_terms(pairs: list[tuple[int, str]]) -> tuple:
    """What :class:`Terms` needs, as plain objects: executors may not have this package when they receive it."""
    holders: dict[str, list[int]] = defaultdict(list)
    for item, term in pairs:
        holders[term].append(item)
    automaton = ahocorasick.Automaton()
    for number, term in enumerate(holders):
        # One character per byte, as the automaton reads texts.
        automaton.add_word(f" {term} ".encode().decode("latin-1"), number)
    automaton.make_automaton()
    held = np.array([len(items) for items in holders.values()], dtype=np.int64)
    return automaton, held, np.cumsum(held) - held, np.array([i for items in holders.values() for i in items], dtype=np.int64)


class Terms:
    """The terms of a set of items: an automaton over them, and for each term the items that hold it."""

    def __init__(self, automaton: ahocorasick.Automaton, held: np.ndarray, first: np.ndarray, items: np.ndarray):
        self.automaton, self.held, self.first, self.items = automaton, held, first, items

    def count(self, text: str | None) -> tuple[int, Counter]:
        """Number of words in ``text``, and how often each term occurs among them."""
        found = words(text)
        if not found or not len(self.automaton):
            return len(found), Counter()
        flat = b" " + b" ".join(found) + b" "
        return len(found), Counter(map(itemgetter(1), self.automaton.iter(flat.decode("latin-1"))))

    def add_up(self, terms: np.ndarray, gains: np.ndarray, scores: np.ndarray) -> None:
        """Add each term's gain to the scores of the items that hold it."""
        held = self.held[terms]
        ends = np.cumsum(held)
        at = np.repeat(self.first[terms] - (ends - held), held) + np.arange(ends[-1])
        np.add.at(scores, self.items[at], np.repeat(gains, held))


def document_counts(docs: DataFrame, shared) -> dict[int, int]:
    """In how many documents each term occurs, with the totals under :data:`DOCUMENTS` and :data:`LENGTH`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, held = Terms(*shared.value), Counter()
        for batch in batches:
            for text in batch.column(1):
                length, found = terms.count(text.as_py())
                held.update(found.keys())
                held.update({DOCUMENTS: int(length > 0), LENGTH: length})
        yield pa.RecordBatch.from_pydict({"term": pa.array(held.keys(), pa.int64()), "n": pa.array(held.values(), pa.int64())})

    return dict(docs.mapInArrow(run, "term bigint, n bigint").groupBy("term").agg(F.sum("n")).collect())


def best_documents(docs: DataFrame, shared, counts: dict[int, int], n_items: int, k: int) -> DataFrame:
    """item, doc_id and score of the best ``k`` documents that each task finds for each item."""
    total, length = counts.get(DOCUMENTS, 0), counts.get(LENGTH, 0)
    weight = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for t, n in counts.items() if t >= 0}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = Terms(*shared.value)
        weights = np.array([weight.get(t, 0) for t in range(len(terms.held))], dtype=np.int64)
        best: list[list[tuple]] = [[] for _ in range(n_items)]
        least = np.ones(n_items, dtype=np.int64)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                n, found = terms.count(text.as_py())
                if not found:
                    continue
                damping = 8 * (10 + 90 * n * total // length)
                which, tf = (np.fromiter(part, np.int64, len(found)) for part in (found.keys(), found.values()))
                scores = np.zeros(n_items, dtype=np.int64)
                terms.add_up(which, weights[which] * (1_000_000_000 * tf // (1000 * tf + damping)), scores)
                for item in np.flatnonzero(scores >= least).tolist():
                    # The heap's least entry is the one to give up: low score, then no id, then a large id.
                    entry = (int(scores[item]), doc_id is not None, -(doc_id or 0))
                    if len(best[item]) < k:
                        heapq.heappush(best[item], entry)
                    else:
                        heapq.heappushpop(best[item], entry)
                    if len(best[item]) == k:
                        least[item] = best[item][0][0]
        rows = [(item, -negated if known else None, score) for item, own in enumerate(best) for score, known, negated in own]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 3,
                                         ["item", "doc_id", "score"])

    return docs.mapInArrow(run, "item bigint, doc_id bigint, score bigint")


def search(docs: DataFrame, items: DataFrame, k: int = 10, text: str = "text") -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the ``k`` documents (doc_id, ``text``) that suit each item best.

    ``items`` has item_id and text. Terms are words of ASCII letters and digits and non-ASCII characters, with only
    A-Z in lower case. An item's rows are read together and each of its terms counts once, more if few documents
    hold it; repeats in a document count less and less, and long documents less than short ones. Equal scores rank
    by ascending doc_id, rows without an id last. Repeated documents rank once each. Null and empty texts have no
    terms; documents that share none with an item don't appear.

    A task holds ``k`` documents for each item, and :data:`PAIRS` bounds the items that are searched at a time.
    Results of several parts are written to shared storage.
    """
    shared_dir(docs.sparkSession)
    sc = docs.sparkSession.sparkContext
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    term = F.explode(F.array_distinct(F.regexp_extract_all(lower, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))))
    pairs = items.select("item_id", term.alias("term")).distinct()
    parts = max(1, -(-pairs.count() // PAIRS))
    found = []
    for part in range(parts):
        chosen = pairs.filter(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()
        numbers = {item: n for n, item in enumerate(dict.fromkeys(r["item_id"] for r in chosen))}
        shared = sc.broadcast(holders_of_terms([(numbers[r["item_id"]], r["term"]) for r in chosen]))
        best = best_documents(docs, shared, document_counts(docs, shared), len(numbers), k)
        names = docs.sparkSession.createDataFrame([(n, item) for item, n in numbers.items()],
                                                  f"item bigint, item_id {items.schema['item_id'].dataType.simpleString()}")
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        ranked = ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
        found.append(ranked if parts == 1 else ranked.checkpoint())
    out = found[0]
    for more in found[1:]:
        out = out.unionAll(more)
    return out
