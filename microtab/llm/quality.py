"""Quality scores learned from trusted good texts and unlabelled web text.

The classifier sees no bad examples.  It minimises the non-negative unbiased
risk of positive-unlabelled learning: the loss of calling unlabelled texts bad,
less what the good ones among them (known from the class prior) would cost,
never let below zero.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from microtab.llm.labelled import adam, held_out, sigmoid, some_texts

#: Most trusted good texts, and twice as many unlabelled ones, that the classifier is fitted on.
TRUSTED_TEXTS = 3_000
#: Share of the trusted texts that may score below 0.6 when the bias is set.
WEAKEST_SHARE = 0.005
THRESHOLD = 0.3
#: Characters whose shapes are counted at a time, which bounds memory for long texts.
_PART_CHARS = 1_000_000


def _shapes() -> np.ndarray:
    """Shape of each ASCII character: space, line end, digit, capital, small letter, or the sign itself."""
    kinds: dict[str, int] = {}
    shape = np.zeros(128, np.int32)
    for c in map(chr, range(128)):
        kind = "0" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else "\n" if c in "\r\n" else c if c.isprintable() and c != " " else " "
        shape[ord(c)] = kinds.setdefault(kind, len(kinds))
    return shape


_SHAPE = _shapes()
_KINDS = int(_SHAPE.max()) + 1
FEATURES = _KINDS * _KINDS + 3


def _features(text: str) -> np.ndarray:
    """Square roots of the shares of all pairs of neighbouring shapes, repetition of words, and length."""
    counts = np.zeros(_KINDS * _KINDS)
    small = _SHAPE[ord("a")]
    for start in range(0, len(text), _PART_CHARS):
        part = text[start : start + _PART_CHARS + 1]
        codes = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32)
        shapes = np.where(codes < 128, _SHAPE[np.minimum(codes, 127)], small)
        if not part.isascii():
            capital = np.fromiter((c > "\x7f" and c.isupper() for c in part), bool, len(part))
            shapes[capital] = _SHAPE[ord("A")]
        counts += np.bincount(shapes[:-1] * _KINDS + shapes[1:], minlength=_KINDS * _KINDS)
    words = text.split()
    doubled = sum(map(eq, words, islice(words, 1, None))) / max(1, len(words))
    return np.concatenate(
        (np.sqrt(counts / max(1, counts.sum())), [np.sqrt(doubled), len(set(words)) / max(1, len(words)), np.log1p(len(text)) / 10])
    )


@dataclass
class QualityModel:
    """Weights of the shape features, with the bias as the last one."""

    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Probability that a text is good, over the whole text; a null text counts as empty."""
        weights = self.weights

        @pandas_udf("double")
        def of(texts: pd.Series) -> pd.Series:
            return pd.Series(sigmoid(np.array([_features(t or "") @ weights[:-1] + weights[-1] for t in texts], float)))

        return of(text)


def fit_quality(docs: DataFrame, labels: DataFrame, trusted: int = TRUSTED_TEXTS) -> QualityModel:
    """Fit on at most ``trusted`` good texts and ``2 * trusted`` texts of any kind.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality`` (1 good, 0 bad; null is no label).  Held-out documents are not
    used.  The class prior is the share of good texts among the labels; it is
    the only thing learned from labels of bad texts.  Without good texts every
    text scores the prior.
    """
    known = labels.filter(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1))
    prior = float(np.clip(known.agg(F.avg("quality")).first()[0] or 0.0, 1e-3, 1 - 1e-3))
    good = some_texts(docs, known.filter("quality = 1"), trusted)
    other = some_texts(docs, docs.filter(~held_out(F.col("doc_id"))), 2 * trusted)
    start = np.append(np.zeros(FEATURES), np.log(prior / (1 - prior)))
    if not good or not other:
        return QualityModel(start)
    p, u = (np.array([np.append(_features(t), 1.0).astype(np.float32) for t in texts]) for texts in (good, other))

    def gradient(w: np.ndarray) -> np.ndarray:
        z_p, z_u = p @ w.astype(np.float32), u @ w.astype(np.float32)
        at_p, at_u = sigmoid(z_p), sigmoid(z_u)
        as_good = (at_p - 1) @ p / len(p)
        as_bad = at_u @ u / len(u) - prior * (at_p @ p) / len(p)
        bad_risk = np.logaddexp(0, z_u).mean() - prior * np.logaddexp(0, z_p).mean()
        # Below zero the risk of bad texts is overfitted, and the step goes back.
        return (prior * as_good + as_bad if bad_risk >= 0 else -as_bad) + 1e-5 * w

    weights = adam(gradient, start, steps=600, rate=0.2)
    # Where good and bad texts lie far apart, the risk hardly depends on the
    # bias.  It is then lowered until the weakest trusted texts score 0.6.
    weakest = np.quantile(p @ weights, WEAKEST_SHARE)
    weights[-1] -= max(0.0, weakest - np.log(0.6 / 0.4))
    return QualityModel(weights)


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (score of 0.3 or more) of every document."""
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), fit_quality(docs, labels).score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
