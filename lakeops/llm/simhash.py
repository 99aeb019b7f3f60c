"""Near-duplicate documents by SimHash: fingerprints that differ in a few bits are linked.

Comparing bits directly needs all pairs. Each fingerprint is mapped to the number of set bits in each
of its 32 two-bit segments, a point whose Manhattan distance to another never exceeds their differing
bits. The segments form slabs; points within distance d agree in all but d slabs, so cells made
of three whole slabs bring every linked pair together. Pairs in a cell are first held against the
Manhattan bound, then against the exact number of differing bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeops.llm.components import components
from lakeops.session import shared_dir

SEED = 42
SEGMENTS = 32
#: The lower bit of every two-bit segment, as a signed 64-bit number.
LOW_BITS = 0x5555555555555555


def fingerprint(text: str | None, shingle: int) -> int:
    """Signed 64-bit SimHash of the word shingles of ``text``; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle, len(words)))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for lo in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[lo:lo + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def segment_counts(bits: Column) -> Column:
    """Set bits of every two-bit segment in its place, written in unary: 00, 01 or 11.

    So the Manhattan distance of two results is the number of their differing bits.
    """
    upper = F.shiftrightunsigned(bits, 1)
    any_set, both_set = (c.bitwiseAND(F.lit(LOW_BITS)) for c in (bits.bitwiseOR(upper), bits.bitwiseAND(upper)))
    return any_set.bitwiseOR(F.shiftleft(both_set, 1))


def apart(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def cell_masks(distance: int) -> list[int]:
    """Masks over the segments of three out of ``distance + 3`` slabs, as signed 64-bit numbers."""
    slabs = np.array_split(np.arange(SEGMENTS), distance + 3)
    masks = [sum(3 << 2 * int(s) for slab in chosen for s in slab) for chosen in combinations(slabs, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints in ``prints`` (fp) that differ in at most ``distance`` bits."""
    points = prints.select("fp", segment_counts(F.col("fp")).alias("counts"))
    cells = F.array(*(F.col("counts").bitwiseAND(F.lit(m)) for m in cell_masks(distance)))
    placed = points.select("fp", "counts", F.posexplode(cells).alias("slabs", "cell"))
    a, b = placed.alias("a"), placed.alias("b")
    near = (apart("a.counts", "b.counts") <= distance) & (apart("a.fp", "b.fp") <= distance)
    return a.join(b, (F.col("a.slabs") == F.col("b.slabs")) & (F.col("a.cell") == F.col("b.cell"))
                  & (F.col("a.fp") < F.col("b.fp")) & near).select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, text: str = "text",
                    carry: tuple[Column, ...] = ()) -> DataFrame:
    """Per row of ``docs``: doc_id, ``fp`` (the fingerprint), ``component_id``, the smallest id of its group, and ``component``.

    A group is whatever links of at most ``distance`` differing bits connect. Texts without words
    have fingerprint 0 and are linked like others. Copies share a fingerprint, which is compared
    once. Rows without an id get the component of their fingerprint; component_id is null if no member has an id,
    while ``component`` (the group's smallest fingerprint) never is. ``carry`` names further columns to return.
    """
    shared_dir(docs.sparkSession)

    @F.pandas_udf("bigint")
    def prints(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint(t, shingle)).astype("int64")

    marked = docs.select("doc_id", *carry, prints(F.col(text)).alias("fp")).checkpoint()
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first")).checkpoint()
    found = components(links(distinct.select("fp"), distance))
    grouped = distinct.join(found.withColumnRenamed("node", "fp"), "fp", "left") \
        .select("fp", "first", F.coalesce("component", "fp").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    return marked.join(grouped.join(smallest, "component").select("fp", "component_id", "component"), "fp") \
        .select(*marked.columns, "component_id", "component")
