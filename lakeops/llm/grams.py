"""Hashed byte n-grams of a text, the features of the linear text classifiers."""

from __future__ import annotations

import numpy as np

BITS = 18
BLOCK = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)

# Words in lower case, everything between them a space; bytes of non-ASCII letters stay.
WORD_BYTES = bytes(c if c >= 0x80 or chr(c).isdigit() or chr(c).islower() else ord(chr(c).lower())
                   if chr(c).isupper() else 0x20 for c in range(256))

# The look of a text: letters become "a" or "A", digits "0", white space one byte; symbols stay.
SHAPE_BYTES = bytes(ord("a") if c >= 0x80 or chr(c).islower() else ord("A") if chr(c).isupper()
                    else ord("0") if chr(c).isdigit() else 0x20 if chr(c).isspace() else c for c in range(256))


def gram_ids(text: str | None, table: bytes, n: int) -> np.ndarray:
    """Distinct buckets (int32, below ``2**BITS``) of the n-grams of ``text`` after mapping its bytes by ``table``.

    Null and empty texts give the grams of a single space run, hence one constant bucket. Long
    texts are hashed block by block, so memory does not grow with them.
    """
    raw = b" " + (text or "").encode("utf-8", "replace").translate(table) + b" " * n
    found = []
    for lo in range(0, len(raw) - n + 1, BLOCK):
        b = np.frombuffer(raw[lo:lo + BLOCK + n - 1], dtype=np.uint8)
        v = np.zeros(len(b) - n + 1, dtype=np.uint64)
        for j in range(n):
            v = (v << np.uint64(8)) | b[j:len(b) - n + 1 + j]
        found.append(np.unique((v * _MIX) >> np.uint64(64 - BITS)))
    return (found[0] if len(found) == 1 else np.unique(np.concatenate(found))).astype(np.int32)


class Grams:
    """Rows of gram buckets as one flat array, for products with a weight vector."""

    def __init__(self, rows: list[np.ndarray], keep: np.ndarray):
        kept = [r[keep[r]] for r in rows]
        self.lengths = np.array([len(r) for r in kept], dtype=np.int64)
        self.flat = np.concatenate(kept) if kept else np.zeros(0, dtype=np.int32)
        self.row = np.repeat(np.arange(len(kept)), self.lengths)

    def dot(self, w: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights=w[self.flat], minlength=len(self.lengths))

    def back(self, g: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(self.flat, weights=g[self.row], minlength=size)


def row_counts(rows: list[np.ndarray]) -> np.ndarray:
    """How many of the rows hold each bucket."""
    return np.bincount(np.concatenate(rows), minlength=1 << BITS) if rows else np.zeros(1 << BITS, dtype=np.int64)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -35, 35)))


class Adam:
    """Adam steps on one weight vector."""

    def __init__(self, size: int, rate: float):
        self.m, self.v, self.t, self.rate = np.zeros(size), np.zeros(size), 0, rate

    def step(self, w: np.ndarray, g: np.ndarray) -> None:
        self.t += 1
        self.m += 0.1 * (g - self.m)
        self.v += 0.001 * (g * g - self.v)
        w -= self.rate * (self.m / (1 - 0.9 ** self.t)) / (np.sqrt(self.v / (1 - 0.999 ** self.t)) + 1e-8)
