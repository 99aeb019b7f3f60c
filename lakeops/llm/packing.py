"""Documents packed into training sequences of a fixed length, with as little padding as possible.

Texts are tokenised where they are read. Their pieces are then spread evenly over tasks, so that long and short ones
meet however the table is stored, and packed in groups of a few thousand. Each group starts from a best-fit packing. A local
search then takes the emptiest sequence and moves its pieces elsewhere, or exchanges one of them for
one or two smaller pieces of a fuller sequence. Every step raises the sum of squared fills, so the
search ends, and sequences that run empty are dropped.
"""

from __future__ import annotations

import base64
import re
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the pattern above understands it, in runs that it would search in too many steps.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
#: Pieces that are packed together. More pad less and take more memory: up to 4 bytes a token.
GROUP = 4096

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint"


def encoder(ranks: bytes, added: dict[str, int]) -> tiktoken.Encoding:
    """A tokenizer from the lines of a rank file (base-64 token, space, id) and the ids of the ``added`` tokens."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens=added,
                             mergeable_ranks={base64.b64decode(t): int(i) for t, i in pairs})


def token_ids(text: str, tokens: tiktoken.Encoding, added: Iterable[str]) -> list[int]:
    """Ids of ``text``, with very long runs of white space encoded apart.

    The pattern takes such a run in one piece, but for its last character if a word follows.
    """
    ids, at = [], 0
    for run in LONG_SPACE.finditer(text):
        ends = run.end() == len(text) or any(text.startswith(t, run.end()) for t in added)
        last = run.end() if ends else run.end() - 1
        ids += tokens.encode(text[at:run.start()], allowed_special="all")
        ids += tokens._encode_single_piece(text[run.start():last].encode())
        at = last
    return ids + tokens.encode(text[at:], allowed_special="all")


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Largest first, each into the fullest bin that has room. Returns the indexes in each bin."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        at = bisect_left(room, (sizes[i], -1))
        if at < len(room):
            left, b = room.pop(at)
        else:
            left, b = capacity, len(bins)
            bins.append([])
        bins[b].append(i)
        if left > sizes[i]:
            insort(room, (left - sizes[i], b))
    return bins


def improve(bins: list[list[int]], sizes: list[int], capacity: int) -> list[list[int]]:
    """Empty as many bins as the local search can, emptiest first."""
    size = np.asarray(sizes, dtype=np.int64)
    where = np.zeros(len(sizes), dtype=np.int64)
    for b, members in enumerate(bins):
        where[members] = b
    fill = np.bincount(where, weights=size, minlength=len(bins)).astype(np.int64)
    alive = fill > 0
    least = -(-int(size.sum()) // capacity)
    stuck = np.zeros(len(bins), dtype=bool)
    while alive.sum() > least:
        open_bins = np.flatnonzero(alive & ~stuck & (fill < capacity))
        if not len(open_bins):
            break
        donor = open_bins[np.argmin(fill[open_bins])]
        if not step(donor, size, where, fill, alive, capacity):
            stuck[donor] = True
        alive[donor] = fill[donor] > 0
    out: list[list[int]] = [[] for _ in range(len(bins))]
    for i, b in enumerate(where.tolist()):
        out[b].append(i)
    return [b for b in out if b]


def step(donor: int, size: np.ndarray, where: np.ndarray, fill: np.ndarray, alive: np.ndarray, capacity: int) -> bool:
    """One move or exchange that takes from ``donor`` and gives to a fuller bin; False if there is none.

    Of all choices the one that leaves the receiving bin fullest is taken.
    """
    room = np.where(alive & (fill >= fill[donor]), capacity - fill, -1)
    room[donor] = -1
    mine = np.flatnonzero(where == donor)
    mine = mine[np.argsort(-size[mine])]
    best = None
    for a in mine:
        fits = np.flatnonzero(room >= size[a])
        if len(fits):
            b = fits[np.argmin(room[fits])]
            where[a] = b
            fill[b] += size[a]
            fill[donor] -= size[a]
            return True
    here = room[where]
    ones = np.flatnonzero(here > 0)
    for a in mine:
        # One for one: a smaller piece whose place, with the room beside it, takes this one.
        gain = size[a] - size[ones]
        fits = np.flatnonzero((gain > 0) & (gain <= here[ones]))
        if len(fits):
            k = fits[np.argmin(here[ones[fits]] - gain[fits])]
            left = here[ones[k]] - gain[k]
            if best is None or left < best[0]:
                best = (left, a, [ones[k]])
            if left == 0:
                break
    if best is None or best[0] > 0:
        # Two for one: neighbours in the order of their bins, so every bin's pieces pair up.
        order = ones[np.lexsort((size[ones], where[ones]))]
        for apart in (1, 2):
            x, y = order[:-apart], order[apart:]
            pair = where[x] == where[y]
            x, y = x[pair], y[pair]
            for a in mine:
                gain = size[a] - size[x] - size[y]
                fits = np.flatnonzero((gain > 0) & (gain <= here[x]))
                if len(fits):
                    k = fits[np.argmin(here[x[fits]] - gain[fits])]
                    left = here[x[k]] - gain[k]
                    if best is None or left < best[0]:
                        best = (left, a, [x[k], y[k]])
    if best is None:
        return False
    _, a, others = best
    b = where[others[0]]
    moved = size[a] - size[others].sum()
    where[a], where[others] = b, donor
    fill[b] += moved
    fill[donor] -= moved
    return True


def pack(docs: DataFrame, ranks: bytes, length: int = 2048, separator: int = 0, text: str = "text",
         added: dict[str, int] | None = None) -> DataFrame:
    """Pieces of every document with their token ids and their place in a sequence.

    ``ranks`` is the content of the tokenizer's rank file. Strings in ``added`` are one token wherever a text
    holds them, with the id given there. A document is its tokens and the
    ``separator`` (null text: the separator alone). Longer ones than ``length`` are cut into full pieces,
    of which the first may be shorter. ``ids`` holds little-endian unsigned 32-bit integers; ``offset`` is
    the piece's place in its sequence, without gaps from 0. Repeated rows are packed once each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    added = added or {}
    types = {"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    names, kinds = zip(*(c.split() for c in PIECES.split(", ")))
    # Two bytes hold an id of most vocabularies on the way to the task that packs it.
    short = max([separator, *added.values(), *(int(line.split()[1]) for line in ranks.splitlines() if line)]) < 1 << 16
    width = np.dtype("<u2" if short else "<u4")

    def table(rows: list[tuple], columns: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, types[k]) for c, k in zip(zip(*rows), kinds)], names[:columns])

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(shared.value, added)
        for batch in batches:
            rows = []
            for doc, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*token_ids(body.as_py() or "", tokens, added), separator], dtype=width)
                cuts = [0, *range(len(ids) % length or length, len(ids), length), len(ids)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc, piece, start, end - start, ids[start:end].tobytes()))
                if len(rows) >= GROUP:
                    yield table(rows, 5)
                    rows = []
            if rows:
                yield table(rows, 5)

    def place(group: list[tuple], sequence: int) -> tuple[pa.RecordBatch, int]:
        sizes = [p[3] for p in group]
        rows = []
        for members in improve(best_fit(sizes, length), sizes, length):
            offset = 0
            for i in members:
                *piece, ids = group[i]
                rows.append((*piece, np.frombuffer(ids, dtype=width).astype("<u4").tobytes(), sequence, offset))
                offset += sizes[i]
            sequence += 1
        return table(rows, 7), sequence

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sequence numbers of a task begin at a multiple of 2^33, so tasks never share one.
        sequence, group = TaskContext.get().partitionId() << 33, []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                group.append(row)
                if len(group) == GROUP:
                    out, sequence = place(group, sequence)
                    group = []
                    yield out
        if group:
            yield place(group, sequence)[0]

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    pieces = texts.mapInArrow(tokenise, ", ".join(PIECES.split(", ")[:5]))
    return pieces.hint("rebalance").mapInArrow(run, PIECES)
