"""Anchors: positions of a byte string that depend only on the bytes around them.

Of all ``size``-byte grams inside every ``span``-byte window the one with the smallest hash is an anchor.
Equal windows, wherever they are, have the same anchor at the same place, so repeats of a span or
longer meet when anchors are grouped by hash, though only one in about half a span of positions is kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1 << 20
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                               0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB)]


def gram_hashes(b: np.ndarray, size: int, seed: int = 1) -> np.ndarray:
    """64-bit hashes of all grams of ``size`` bytes (a power of two), doubling the length step by step."""
    h, done = b.astype(np.uint64) + np.uint64(seed), 1
    while done < size:
        h = h[:-done] * _ODD[done.bit_length() - 1] + h[done:]
        h ^= h >> np.uint64(29)
        done *= 2
    return h * _ODD[7]


def sliding_min(v: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while 2 * done <= width:
        v, done = np.minimum(v[:-done], v[done:]), 2 * done
    return np.minimum(v[:len(v) - (width - done)], v[width - done:]) if done < width else v


def anchors(raw: bytes, size: int, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes (int64) of the anchors of ``raw``; none if it is shorter than ``span``."""
    at, found = [], []
    for lo in range(0, len(raw) - span + 1, BLOCK - span):
        b = np.frombuffer(raw, dtype=np.uint8, count=min(BLOCK, len(raw) - lo), offset=lo)
        if len(b) < span:
            break
        h = gram_hashes(b, size)
        # The hash decides; among equal ones the leftmost, whose position fills the low bits.
        low = np.uint64(BLOCK - 1)
        chosen = sliding_min((h & ~low) | np.arange(len(h), dtype=np.uint64), span - size + 1) & low
        chosen = np.unique(chosen).astype(np.int64)
        at.append(chosen + lo)
        found.append(h[chosen].view(np.int64))
    if not at:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    at, first = np.unique(np.concatenate(at), return_index=True)
    return at, np.concatenate(found)[first]


def with_anchors(rows: DataFrame, size: int, span: int) -> DataFrame:
    """doc_id, body, ``h`` and ``at`` (hash and byte position) of every anchor of ``rows`` (doc_id, body, text)."""
    @F.pandas_udf("struct<h:array<bigint>,at:array<int>>")
    def find(texts: pd.Series) -> pd.DataFrame:
        found = [anchors((t or "").encode("utf-8", "replace"), size, span) for t in texts]
        return pd.DataFrame({"h": [h for _, h in found], "at": [at.astype(np.int32) for at, _ in found]})

    return rows.select("doc_id", "body", find("text").alias("f")) \
        .select("doc_id", "body", F.explode(F.arrays_zip("f.h", "f.at")).alias("m")).select("doc_id", "body", "m.h", "m.at")


def common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8
