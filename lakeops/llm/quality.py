"""Quality of documents from their own text and from the sites and sections they come from.

A linear classifier over the look of a text gives each document's own evidence. Means of that evidence by site
and by section of a site are shrunk toward the level above: a section with few documents follows its site, a site with few
follows the corpus. How strongly is estimated from the data, by comparing the spread within groups with the spread between them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeops.llm.grams import BITS, SHAPE_BYTES, Adam, Grams, gram_ids, row_counts, sigmoid
from lakeops.llm.toxicity import sampled
from lakeops.session import shared_dir

GRAM = 4


def look(text: str | None) -> np.ndarray:
    """Buckets of the shape grams of a text, and of how often it repeats its words."""
    words = (text or "").split()
    varied = len(set(words)) / len(words) if words else 0.0
    extra = zlib.crc32(b"varied %d" % int(10 * varied)) >> (32 - BITS)
    return np.union1d(gram_ids(text, SHAPE_BYTES, GRAM), [extra]).astype(np.int32)


def fit_logistic(rows: list[np.ndarray], good: np.ndarray, steps: int = 300, rate: float = 0.02, decay: float = 1e-3) -> np.ndarray:
    """Weights (the last is the bias) of a logistic regression over buckets that five rows or more hold."""
    size = 1 << BITS
    x = Grams(rows, row_counts(rows) >= 5)
    w, adam = np.zeros(size + 1), Adam(size + 1, rate)
    for _ in range(steps):
        miss = (sigmoid(x.dot(w) + w[-1]) - good) / len(good)
        g = np.append(x.back(miss, size), miss.sum())
        g[:-1] += decay * w[:-1]
        adam.step(w, g)
    return w


def train_on(docs: DataFrame, labels: DataFrame, examples: int = 8000) -> np.ndarray | None:
    """A classifier from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    ``examples`` bounds the sample of labelled documents it learns from. None unless both labels occur.
    """
    @F.pandas_udf("array<int>")
    def looks(texts: pd.Series) -> pd.Series:
        return texts.map(look)

    known = labels.filter(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    # Bounded by ``examples``, so the labels may be broadcast.
    chosen = F.broadcast(sampled(known, F.col("doc_id"), examples, known.count()))
    got = docs.select("doc_id", "text").join(chosen, "doc_id").select("quality", looks("text").alias("look")).toPandas()
    if got["quality"].nunique() < 2:
        return None
    return fit_logistic([np.asarray(r) for r in got["look"]], got["quality"].to_numpy(dtype=float))


def with_evidence(docs: DataFrame, weights: np.ndarray | None, text: str = "text") -> DataFrame:
    """``docs`` with ``evidence``: the classifier's probability that the text is good, 0.5 without a classifier."""
    if weights is None:
        return docs.withColumn("evidence", F.lit(0.5))
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    @F.pandas_udf("double")
    def good(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        w = shared.value
        for texts in batches:
            yield pd.Series(sigmoid(np.array([w[look(t)].sum(dtype=np.float64) for t in texts]) + w[-1]))

    return docs.withColumn("evidence", good(F.col(text)))


def shrinkage(groups: DataFrame) -> float:
    """How many documents the level above counts for: variance within ``groups`` over variance around the level above.

    ``groups`` has n, total and squares of the evidence in each group, and above_n and above_total of the group it belongs to.
    """
    mean, above = F.col("total") / F.col("n"), F.col("above_total") / F.col("above_n")
    own = F.greatest(F.lit(0.0), F.col("squares") / F.col("n") - mean ** 2)
    r = groups.agg(F.sum("n").alias("n"), F.sum(F.col("n") * own).alias("within"), F.sum(F.col("n") * (mean - above) ** 2).alias("spread"),
                   # What the means of groups that are alike would differ by chance.
                   F.sum(own * (1 - F.col("n") / F.col("above_n"))).alias("noise")).first()
    if not r["n"]:
        return 1.0
    within, between = max(r["within"] / r["n"], 1e-6), (r["spread"] - r["noise"]) / r["n"]
    return float(min(1e6, max(1.0, within / max(between, 1e-9))))


def log_odds(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def site_posteriors(scored: DataFrame) -> DataFrame:
    """``scored`` (site, section, evidence and more) with ``site_prior``, ``section_prior`` and ``quality``.

    The section's prior leaves the document's own evidence out, then both are combined as odds. Null sites and sections
    form groups of their own.
    """
    sums = [F.count("*").alias("n"), F.sum("evidence").alias("total"), F.sum(F.col("evidence") ** 2).alias("squares")]
    sections = scored.groupBy("site", "section").agg(*sums)
    sites = sections.groupBy("site").agg(*(F.sum(c).alias(c) for c in ("n", "total", "squares")))
    whole = sites.agg(F.sum("n").alias("n"), F.sum("total").alias("total")).first()
    overall = whole["total"] / whole["n"] if whole["n"] else 0.5
    of_site = shrinkage(sites.withColumns({"above_n": F.lit(whole["n"]), "above_total": F.lit(whole["total"])}))
    sites = sites.select(F.col("site").alias("s"), F.col("n").alias("above_n"), F.col("total").alias("above_total"))
    groups = sections.join(sites, F.col("site").eqNullSafe(F.col("s")))
    of_section = shrinkage(groups)
    groups = groups.select(F.col("site").alias("s"), F.col("section").alias("t"), "n", "total", F.col("above_n").alias("site_n"), F.col("above_total").alias("site_total"))
    joined = scored.join(groups, F.col("site").eqNullSafe(F.col("s")) & F.col("section").eqNullSafe(F.col("t")))
    site = (of_site * overall + F.col("site_total") - F.col("evidence")) / (of_site + F.col("site_n") - 1)
    section = (of_section * F.col("site_prior") + F.col("total") - F.col("evidence")) / (of_section + F.col("n") - 1)
    odds = log_odds(F.col("evidence")) + log_odds(F.col("section_prior")) - log_odds(F.lit(overall))
    return joined.withColumn("site_prior", site).withColumn("section_prior", section) \
        .withColumn("quality", 1 / (1 + F.exp(-odds))).drop("s", "t", "n", "total", "site_n", "site_total")


def quality_of(docs: DataFrame, weights: np.ndarray | None, site: str = "source", section: str = "lang", text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, site, section, evidence, the two priors and quality from 0 to 1.

    Null and empty texts have the evidence of an empty text.
    """
    shared_dir(docs.sparkSession)
    scored = with_evidence(docs.select("doc_id", F.col(site).cast("string").alias("site"), F.col(section).cast("string").alias("section"),
                                       F.col(text).alias("text")), weights).drop("text")
    return site_posteriors(scored.checkpoint())
