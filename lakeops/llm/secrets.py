"""Secrets in texts: keyword automaton first, anchored expressions near its hits, checksums last.

Kinds, in the order in which spans that start together are listed:

* ``assign`` - a password-like name, ``=`` or ``:`` and a value of six or more characters;
* ``access`` - an access key id of 20 or more characters;
* ``hex`` - a run of 24 or more lower-case hexadecimal digits;
* ``github``, ``npm`` - tokens that embed the CRC-32 of their own random part, and only those whose
  checksum is right.
"""

from __future__ import annotations

import re
import zlib

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["assign", "access", "hex", "github", "npm"]
BASE_KINDS = KINDS[:3]

# What the automaton looks for in the lower-cased text, and the kind each keyword may begin.
KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign",
    "apikey": "assign", "api_key": "assign", "akia": "access",
    "ghp_": "github", "gho_": "github", "ghu_": "github", "ghs_": "github", "ghr_": "github", "npm_": "npm",
}
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
CHECKSUMMED = re.compile(r"(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z_])")
HEX = re.compile(r"[0-9a-f]{24,}")
HEX_SAMPLES = re.compile(r"[0-9a-f]{3,}")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

SPAN = "array<struct<kind:string,start:int,end:int>>"


def checksum(random_part: str) -> str:
    """The six characters a checksummed token ends with: base-62 CRC-32 of the part before them."""
    n, digits = zlib.crc32(random_part.encode("ascii")), ""
    while len(digits) < 6:
        n, d = divmod(n, 62)
        digits = BASE62[d] + digits
    return digits


def hex_runs(text: str) -> list[tuple[int, int]]:
    """Runs of 24 or more hexadecimal digits. Each covers three characters of every eighth one."""
    found = []
    for m in HEX_SAMPLES.finditer(text[::8]):
        found += [r.span() for r in HEX.finditer(text, max(0, m.start() * 8 - 7), m.end() * 8)]
    return found


def automaton() -> ahocorasick.Automaton:
    keywords = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        keywords.add_word(word, (len(word), kind))
    keywords.make_automaton()
    return keywords


def find_secrets(text: str | None, keywords: ahocorasick.Automaton) -> list[dict]:
    """Spans in code points, end exclusive, leftmost and non-overlapping within each kind."""
    if not text:
        return []
    # Only ASCII letters change, so offsets stay.
    lowered = text.encode("utf-8", "replace").lower().decode("utf-8")
    hits = sorted((end - size + 1, kind) for end, (size, kind) in keywords.iter(lowered))
    spans = [("hex", *run) for run in hex_runs(text)]
    done = dict.fromkeys(KINDS, 0)
    for start, kind in hits:
        if start < done[kind]:
            continue
        if kind == "assign":
            m, good = ASSIGN.match(text, start), lambda m: len(m[2]) >= 6
        elif kind == "access":
            m, good = ACCESS.match(text, start), lambda m: len(m[0]) >= 20
        else:
            m, good = CHECKSUMMED.match(text, start), lambda m: checksum(m[1]) == m[2]
        if m:
            done[kind] = m.end()
            if good(m):
                spans.append((kind, *m.span()))
    return [{"kind": k, "start": s, "end": e} for k, s, e in sorted(spans, key=lambda x: (x[1], KINDS.index(x[0])))]


def with_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with an array of secrets: kind, start and end in code points.

    Null and empty texts have none. Other columns pass through; one named ``into`` is replaced.
    """
    @F.pandas_udf(SPAN)
    def scan(texts: pd.Series) -> pd.Series:
        keywords = automaton()
        return texts.map(lambda t: find_secrets(t, keywords))

    return docs.withColumn(into, scan(F.col(text)))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
