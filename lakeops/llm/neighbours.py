"""Nearest neighbours by inner product along shifted Hilbert curves.

Vectors are projected to a few random directions and ordered along a Hilbert curve, several times with other
directions and shifts. Each ordering is cut into ranges of equal size; a query is compared with all vectors in its
own range and those beside it, and the best of all orderings remain. How many ranges that takes is read from the
exact neighbours of some queries, so the share found doesn't fall as a table grows. Equal vectors are searched once: they share
their neighbours, and only the few with the smallest ids can be among anyone's nearest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeops.session import shared_dir

CURVES = 8
DIRECTIONS = 8
BITS = 4
#: Vectors in a range of a curve. Larger ranges find more neighbours and take more comparisons.
RANGE = 5000
#: Ranges of a curve at most, which bounds their shared limits; ranges grow beyond.
MOST_RANGES = 20_000
#: Queries whose exact neighbours are looked up, and the share of these that the ranges must hold.
SAMPLE = 256
FOUND = 0.93


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position of each row of ``cells`` (unsigned coordinates below ``2**bits``) on the Hilbert curve."""
    x = cells.T.astype(np.uint64)
    for bit in range(bits - 1, 0, -1):
        top, low = np.uint64(1 << bit), np.uint64((1 << bit) - 1)
        for i in range(len(x)):
            turned = (x[i] & top) != 0
            swap = np.where(turned, np.uint64(0), (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] & np.uint64(1 << bit)) != 0, np.uint64((1 << bit) - 1), np.uint64(0))
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = (key << np.uint64(1)) | ((row >> np.uint64(bit)) & np.uint64(1))
    return key.astype(np.int64)


def curve_keys(vectors: np.ndarray, scale: float, seed: int = 11) -> np.ndarray:
    """One key a curve for every row; ``scale`` is the usual size of a coordinate."""
    rng, keys = np.random.default_rng(seed), []
    for _ in range(CURVES):
        directions, _ = np.linalg.qr(rng.normal(size=(vectors.shape[1], min(DIRECTIONS, vectors.shape[1]))))
        spread = vectors @ directions / scale + rng.uniform(0, 0.5, size=directions.shape[1])
        cells = np.clip((spread + 2.5) / 5 * (1 << BITS), 0, (1 << BITS) - 1)
        keys.append(hilbert_keys(cells.astype(np.uint64), BITS))
    return np.stack(keys, axis=1)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each row and their ids, ties to smaller ids."""
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def exact(held: DataFrame, queries: np.ndarray, k: int) -> DataFrame:
    """query (row of ``queries``), score and id of the ``k`` rows of ``held`` with the largest inner products."""
    shared = held.sparkSession.sparkContext.broadcast(queries)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top, ids = np.zeros((len(queries), 0)), np.zeros((len(queries), 0), dtype=np.int64)
        for b in batches:
            if len(b):
                block = b.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(b), -1).astype(np.float64)
                scores = shared.value @ block.T
                there = np.broadcast_to(b.column(0).to_numpy(), scores.shape)
                top, ids = best(np.hstack([top, scores]), np.hstack([ids, there]), k)
        query = np.repeat(np.arange(len(top)), top.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), pa.array(top.ravel()), pa.array(ids.ravel())], ["query", "score", "id"])

    order = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return held.select("id", "embedding").mapInArrow(scan, "query bigint, score double, id bigint") \
        .withColumn("rank", order).filter(F.col("rank") <= k).drop("rank")


def nearest(vectors: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` (vec_id, embedding) with the largest inner product, for each query.

    Queries are the rows whose id is divisible by ``every``; they never find their own id. Returns query_id, rank
    from 1, vec_id and score. Vectors that are null, zero, or hold null or non-finite components take no part, nor
    do rows without an id or of an unusual length. Repeated rows count once. Tables of up to one range are
    searched completely.
    """
    shared_dir(vectors.sparkSession)
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    squares = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    usable = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding") \
        .filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).filter(~bad) \
        .filter(F.exists("embedding", lambda x: x != 0)).withColumn("size", F.size("embedding"))
    sizes = usable.groupBy("size").agg(F.count("*").alias("n"), F.sum(squares).alias("squares")) \
        .orderBy(F.desc("n"), "size").first()
    if sizes is None:
        return usable.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    dims, scale = sizes["size"], float(np.sqrt(sizes["squares"] / sizes["n"] / sizes["size"])) or 1.0
    usable = usable.filter(F.col("size") == dims).select("vec_id", F.xxhash64("embedding").alias("vector"), "embedding")
    asking = usable.filter(F.col("vec_id") % every == 0)
    # One more than k, since a query may be among its own nearest.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    held = usable.dropDuplicates(["vector", "vec_id"]).withColumn("copy", copy).filter(F.col("copy") <= k + 1) \
        .select(F.col("vec_id").alias("id"), "vector", "embedding").checkpoint()
    n = held.count()

    @F.pandas_udf("array<bigint>")
    def keys(batch: pd.Series) -> pd.Series:
        return pd.Series(list(curve_keys(np.stack(batch.to_list()).astype(np.float64), scale)))

    def on_curves(rows: DataFrame) -> DataFrame:
        # The vector's hash fills the low bits, so similar vectors spread over ranges too.
        low = F.pmod("vector", F.lit(1 << 31))
        return rows.select("id", "embedding", low.alias("low"), F.posexplode(keys("embedding")).alias("curve", "key")) \
            .select("id", "embedding", "curve", F.shiftleft("key", 31).bitwiseOR(F.col("low")).alias("key"))

    placed = on_curves(held)
    ranges = min(MOST_RANGES, max(1, -(-n // RANGE)))
    limits: dict[int, np.ndarray] = {}
    if ranges > 1:
        at = [i / ranges for i in range(1, ranges)]
        cuts = placed.groupBy("curve").agg(F.percentile_approx("key", at, max(10_000, 10 * ranges)).alias("cuts"))
        limits = {r["curve"]: np.array(r["cuts"]) for r in cuts.collect()}
    shared = vectors.sparkSession.sparkContext.broadcast(limits)

    @F.pandas_udf("int")
    def range_of(curve: pd.Series, key: pd.Series) -> pd.Series:
        out = np.zeros(len(key), dtype=np.int32)
        for c, cuts in shared.value.items():
            mine = curve.to_numpy() == c
            out[mine] = np.searchsorted(cuts, key.to_numpy()[mine], side="right")
        return pd.Series(out)

    def ranges_beside() -> int:
        """How many ranges on either side of a query's hold the wanted share of the neighbours of some queries."""
        some = asking.dropDuplicates(["vector"]).orderBy("vector").limit(SAMPLE).collect()
        if ranges <= 3 or not some:
            return 1
        pairs = [(r["query"], r["id"]) for r in exact(held, np.array([r["embedding"] for r in some], dtype=np.float64), k + 1).collect()]
        ids = vectors.sparkSession.createDataFrame([(i,) for i in {i for _, i in pairs}], "id bigint")
        near = held.join(F.broadcast(ids), "id").dropDuplicates(["id"]).collect()

        def parts(rows: list) -> np.ndarray:
            low = np.array([r["vector"] % (1 << 31) for r in rows])
            keys = curve_keys(np.array([r["embedding"] for r in rows], dtype=np.float64), scale) << 31 | low[:, None]
            return np.stack([np.searchsorted(limits[c], keys[:, c], side="right") for c in range(CURVES)], axis=1)

        own, place, there = parts(some), {r["id"]: n for n, r in enumerate(near)}, parts(near)
        apart = sorted(int(np.abs(own[q] - there[place[i]]).min()) for q, i in pairs if i != some[q]["vec_id"])
        return max(1, apart[int(np.ceil(FOUND * len(apart))) - 1]) if apart else 1

    beside = ranges_beside()
    in_ranges = lambda rows: rows.select("curve", range_of("curve", "key").alias("part"), "id", "embedding")
    asked = in_ranges(on_curves(asking.dropDuplicates(["vector"]).withColumn("id", F.col("vector")))) \
        .withColumn("part", F.explode(F.sequence(F.col("part") - beside, F.col("part") + beside))) \
        .filter((F.col("part") >= 0) & (F.col("part") < ranges))
    rows = in_ranges(placed).withColumn("query", F.lit(0)).unionByName(asked.withColumn("query", F.lit(1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by range, queries first; candidates pass by in blocks, so a range of any size fits."""
        at, ids, asking, held_ids, held = None, [], [], None, None

        def close() -> pa.RecordBatch:
            found = [[{"score": s, "vec_id": v} for s, v in zip(a, b)] for a, b in zip(held.tolist(), held_ids.tolist())]
            kind = pa.list_(pa.struct([("score", pa.float64()), ("vec_id", pa.int64())]))
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, kind)], ["vector", "found"])

        for b in batches:
            curve, part, query, row_id = (b.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            block = b.column(4).flatten().to_numpy(zero_copy_only=False).reshape(len(curve), -1).astype(np.float64)
            edges = np.flatnonzero((np.diff(curve) != 0) | (np.diff(part) != 0) | (np.diff(query) != 0)) + 1
            for lo, hi in zip([0, *edges], [*edges, len(curve)]):
                if at != (curve[lo], part[lo]):
                    if held is not None:
                        yield close()
                    at, ids, asking, held = (curve[lo], part[lo]), [], [], None
                if query[lo]:
                    ids += row_id[lo:hi].tolist()
                    asking.append(block[lo:hi])
                elif ids:
                    if held is None:
                        asking = np.concatenate(asking)
                        held, held_ids = np.zeros((len(ids), 0)), np.zeros((len(ids), 0), dtype=np.int64)
                    for a in range(lo, hi, 2048):
                        there = row_id[a:min(hi, a + 2048)]
                        scores = asking @ block[a:min(hi, a + 2048)].T
                        held, held_ids = best(np.hstack([held, scores]), np.hstack([held_ids, np.broadcast_to(there, scores.shape)]), k + 1)
        if held is not None:
            yield close()

    found = rows.select("curve", "part", "query", "id", "embedding").repartition("curve", "part") \
        .sortWithinPartitions("curve", "part", F.desc("query")) \
        .mapInArrow(search, "vector bigint, found array<struct<score:double,vec_id:bigint>>")
    # Curves may give one pair scores that differ in the last bits, so ids tell which candidates are the same.
    ranked = found.groupBy("vector").agg(F.flatten(F.collect_list("found")).alias("found")) \
        .withColumn("found", F.array_sort(F.transform("found", lambda f: F.struct((-f["score"]).alias("minus"), f["vec_id"].alias("vec_id"))))) \
        .withColumn("ids", F.slice(F.array_distinct(F.col("found.vec_id")), 1, k + 1)) \
        .select("vector", F.transform("ids", lambda i: F.element_at(F.filter("found", lambda f: f["vec_id"] == i), 1)).alias("found"))
    others = F.slice(F.filter("found", lambda f: f["vec_id"] != F.col("query_id")), 1, k)
    return asking.select(F.col("vec_id").alias("query_id"), "vector").distinct().join(ranked, "vector") \
        .select("query_id", F.posexplode(others).alias("at", "f")).select(
            "query_id", (F.col("at") + 1).alias("rank"), "f.vec_id", (-F.col("f.minus")).alias("score"))
