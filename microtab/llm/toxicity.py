"""Toxicity scores from a linear classifier over character n-grams.

A text is the set of its hashed character n-grams.  Each n-gram is scaled by
the log ratio of how often it occurs in toxic and in other labelled texts, as
naive Bayes would weigh it, and a logistic regression is fitted on the scaled
features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from microtab.llm.labelled import adam, held_out, sigmoid, some_texts

GRAMS = (3, 4, 5)
BUCKETS = 1 << 20
#: Most labelled texts of each class that the classifier is fitted on.
TEXTS_PER_CLASS = 2_000
#: An n-gram counts when so many of the labelled texts hold it, or a third of the toxic ones if that is less.
MIN_TEXTS = 8
#: Texts added to the counts of every n-gram, in the proportion of the classes.
SMOOTHING = 5
#: Smallest log ratio, either way, of an n-gram that counts.
MIN_RATIO = 1.5
THRESHOLD = 0.5
#: Characters that are hashed at a time, which bounds memory for long texts.
_PART_CHARS = 1_000_000


def _grams(text: str, last_seen: np.ndarray) -> np.ndarray:
    """Buckets of the distinct n-grams of a text; ``last_seen`` is scratch space of ``BUCKETS`` numbers."""
    found = []
    text = f" {text.lower()} "
    for start in range(0, len(text), _PART_CHARS):
        part = text[start : start + _PART_CHARS + max(GRAMS) - 1]
        chars = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32)
        hashed = np.zeros(len(chars), np.uint32)
        for n in range(1, max(GRAMS) + 1):
            if len(chars) < n:
                break
            hashed = hashed[: len(chars) - n + 1] * np.uint32(0x01000193) + chars[n - 1 :] * np.uint32(0x9E3779B1)
            if n in GRAMS:
                found.append(((hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x85EBCA6B)) >> np.uint32(12))
    if not found:
        return np.zeros(0, np.uint32)
    buckets = np.concatenate(found)
    order = np.arange(len(buckets), dtype=np.int32)
    last_seen[buckets] = order
    return buckets[last_seen[buckets] == order]


@dataclass
class ToxicityModel:
    """Weight of every bucket of n-grams, and the score of a text without any."""

    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic, over the whole text; a null text counts as empty."""
        weights, bias = self.weights, self.bias

        @pandas_udf("double")
        def of(texts: pd.Series) -> pd.Series:
            seen = np.zeros(BUCKETS, np.int32)
            return pd.Series(sigmoid(np.array([bias + weights[_grams(t or "", seen)].sum(dtype=float) for t in texts], float)))

        return of(text)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = TEXTS_PER_CLASS) -> ToxicityModel:
    """Fit on at most ``per_class`` toxic and as many other labelled texts.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic`` (1 or 0; null is no label).  Held-out documents are not used.
    Without labels of both kinds every text scores the share of toxic labels.
    """
    known = labels.filter(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1))
    toxic_share = known.agg(F.avg("toxic")).first()[0] or 0.0
    texts = [some_texts(docs, known.filter(F.col("toxic") == c), per_class) for c in (0, 1)]
    prior = float(np.clip(toxic_share, 1e-3, 1 - 1e-3))
    bias = float(np.log(prior / (1 - prior)))
    if not texts[0] or not texts[1]:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), bias)
    seen = np.zeros(BUCKETS, np.int32)
    toxic = np.repeat([0.0, 1.0], [len(g) for g in texts])

    occurs = [np.zeros(BUCKETS), np.zeros(BUCKETS)]
    for count, group in zip(occurs, texts):
        for t in group:
            count[_grams(t, seen)] += 1
    # Smoothed by class size: an n-gram never seen weighs nothing, a rare one little.
    all_texts = len(toxic)
    rates = [(o + SMOOTHING * len(g) / all_texts) / len(g) for o, g in zip(occurs, texts)]
    ratio = np.log(rates[1] / rates[0])

    # An n-gram of very few texts says more about those texts than about toxicity.
    fewest = min(MIN_TEXTS, max(2, len(texts[1]) // 3))
    telling = (np.abs(ratio) > MIN_RATIO) & (occurs[0] + occurs[1] >= fewest)
    used = np.flatnonzero(telling)
    place = np.zeros(BUCKETS, np.int32)
    place[used] = np.arange(len(used))
    # The texts' n-grams are made a second time, as holding them all takes more memory than the rest.
    rows = [place[g[telling[g]]] for group in texts for g in (_grams(t, seen) for t in group)]
    flat = np.concatenate(rows)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    ratio = ratio[used]
    scaled = ratio[flat]
    weight = np.where(toxic == 1, 0.5 / len(texts[1]), 0.5 / len(texts[0]))

    def gradient(w: np.ndarray) -> np.ndarray:
        z = np.bincount(owner, w[flat] * scaled, len(rows)) + w[-1]
        error = (sigmoid(z) - toxic) * weight
        g = np.bincount(flat, error[owner] * scaled, len(used) + 1) + 0.01 * w
        g[-1] = error.sum()
        return g

    start = np.zeros(len(used) + 1)
    start[-1] = bias
    w = adam(gradient, start, steps=150, rate=0.01)
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = w[:-1] * ratio
    return ToxicityModel(weights, float(w[-1]))


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (score of 0.5 or more) of every document."""
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), fit_toxicity(docs, labels).score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents predicted to be toxic; no text is shuffled."""
    return docs.filter(fit_toxicity(docs, labels).score(F.col("text")) < THRESHOLD)
