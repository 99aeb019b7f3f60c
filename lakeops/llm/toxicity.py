"""Toxicity scores from non-negative positive-unlabelled learning.

Only confirmed toxic texts are used as examples; everything else is unlabelled text that may
hold more of them. The risk of calling a text clean is estimated on the unlabelled texts and
corrected by the share of toxic ones among them (the class prior); where that estimate turns
negative, the classifier has begun to memorise the examples and takes a step back instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeops.llm.grams import BITS, WORD_BYTES, Adam, Grams, gram_ids, row_counts, sigmoid

GRAM = 5
CLASSIFIERS = 3
#: Score from which a text counts as toxic.
SURE = 0.7


def fit_nnpu(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
             steps: int = 200, rate: float = 0.05, decay: float = 1e-4,
             support: float = 0.02) -> np.ndarray:
    """Weights (the last is the bias) of a linear classifier over gram buckets.

    ``positive`` and ``unlabelled`` hold the buckets of each text; ``prior`` is the share of
    positives among the unlabelled. Minimises the non-negative risk with the logistic loss over the
    buckets that are typical of the examples; all others weigh 0.
    """
    size = 1 << BITS
    in_positive, in_unlabelled = row_counts(positive), row_counts(unlabelled)
    # Buckets that a fair share of the examples holds, and far more of them than of the unlabelled texts.
    keep = (in_positive >= max(5, support * len(positive))) & \
        (in_positive / len(positive) > 2 * in_unlabelled / len(unlabelled))
    p, u = Grams(positive, keep), Grams(unlabelled, keep)
    w, adam = np.zeros(size + 1), Adam(size + 1, rate)
    w[-1] = np.log(prior / (1 - prior))
    for _ in range(steps):
        fp, fu = p.dot(w) + w[-1], u.dot(w) + w[-1]
        clean_risk = np.logaddexp(0, fu).mean() - prior * np.logaddexp(0, fp).mean()
        gp, gu = -prior * sigmoid(fp) / len(fp), sigmoid(fu) / len(fu)
        if clean_risk >= 0:
            gp = gp - prior * sigmoid(-fp) / len(fp)
        else:
            gp, gu = -gp, -gu
        g = np.append(p.back(gp, size) + u.back(gu, size), gp.sum() + gu.sum())
        g[:-1] += decay * w[:-1]
        adam.step(w, g)
    # The prior says how many unlabelled texts may be toxic; no more of them get a score of SURE.
    w[-1] -= max(0.0, np.quantile(u.dot(w) + w[-1], 1 - prior) - np.log(SURE / (1 - SURE)))
    return w


def fit(examples: DataFrame, prior: float) -> np.ndarray | None:
    """Average of :data:`CLASSIFIERS` classifiers, each trained by one task on all positives and its share of the rest.

    ``examples`` has ``positive`` (boolean; false: unlabelled) and ``text``; keep it to a bounded
    sample, since a share is held in memory. None when no positive example exists.
    """
    @F.pandas_udf("array<int>")
    def grams(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: gram_ids(t, WORD_BYTES, GRAM))

    def train(share: pd.DataFrame) -> pd.DataFrame:
        rows, is_positive = [np.asarray(r) for r in share["grams"]], share["positive"].to_numpy(dtype=bool)
        positive = [r for r, y in zip(rows, is_positive) if y]
        unlabelled = [r for r, y in zip(rows, is_positive) if not y]
        if not positive or not unlabelled:
            return pd.DataFrame({"weights": pd.Series(dtype=object)})
        w = fit_nnpu(positive, unlabelled, prior)
        return pd.DataFrame({"weights": [w.astype("<f4").tobytes()]})

    every = F.sequence(F.lit(0), F.lit(CLASSIFIERS - 1))
    one = F.array(F.pmod(F.xxhash64("text"), F.lit(CLASSIFIERS)).cast("int"))
    shares = examples.select("positive", grams(F.col("text")).alias("grams"),
                             F.when(F.col("positive"), every).otherwise(one).alias("shares")) \
        .select(F.explode("shares").alias("share"), "positive", "grams")
    trained = shares.groupBy("share").applyInPandas(train, "weights binary").collect()
    if not trained:
        return None
    return np.mean([np.frombuffer(r["weights"], dtype="<f4") for r in trained], axis=0)


def sampled(docs: DataFrame, key: Column, wanted: int, total: int) -> DataFrame:
    """About ``wanted`` of ``total`` rows, chosen by a hash of ``key``; all rows if there are fewer."""
    share = min(1.0, wanted / max(1, total))
    return docs.filter(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) < int(share * 1_000_000))


def train_on(docs: DataFrame, labels: DataFrame, positives: int = 4000, unlabelled: int = 12000) -> dict:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    The caller passes only rows that may be learned from. ``positives`` and ``unlabelled`` bound
    the sample of texts a model is trained on. The class prior is the toxic share of all labels.
    Without any toxic label the model scores every text with prior 0.
    """
    known = labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    n, toxic = known.agg(F.count("*"), F.coalesce(F.sum((F.col("toxic") == 1).cast("long")), F.lit(0))).first()
    if not toxic:
        return {"weights": None, "prior": 0.0}
    prior = min(0.9, max(toxic / n, 1e-3))
    # Bounded by ``positives``, so the ids may be broadcast.
    ids = sampled(known.filter("toxic = 1").select("doc_id").distinct(), F.col("doc_id"), positives, toxic)
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    examples = text.join(F.broadcast(ids), "doc_id", "left_semi").select(F.lit(True).alias("positive"), "text") \
        .unionAll(sampled(text, F.col("doc_id"), unlabelled, docs.count()).select(F.lit(False), "text"))
    return {"weights": fit(examples, prior), "prior": prior}


def score(docs: DataFrame, model: dict, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with the column ``into``: 0 to 1, higher for likelier toxic texts.

    Only the text counts. Null and empty texts have no evidence and get the classifier's base score.
    """
    weights = model["weights"]
    if weights is None:
        return docs.withColumn(into, F.lit(float(model["prior"])))
    shared = docs.sparkSession.sparkContext.broadcast(np.asarray(weights, dtype=np.float32))

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        w = shared.value
        for texts in batches:
            z = np.array([w[gram_ids(t, WORD_BYTES, GRAM)].sum(dtype=np.float64) for t in texts]) + w[-1]
            yield pd.Series(sigmoid(z))

    return docs.withColumn(into, toxicity(F.col(text)))
