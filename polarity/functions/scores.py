"""Score expressions over two-class score arrays (class 0, class 1)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from polarity.functions.text import col_of


def s0(scores) -> Column:
    return F.get(col_of(scores), 0)


def s1(scores) -> Column:
    return F.get(col_of(scores), 1)


def logits_class1_score(scores) -> Column:
    """Softmax probability of class 1 for two logits: 1 / (1 + exp(s0 - s1))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(s0(scores) - s1(scores)))


def class1_score(kind, scores) -> Column:
    """Class-1 score of a stored output: softmax for logits, s1 for probabilities."""
    return F.when(col_of(kind) == "logits", logits_class1_score(scores)).otherwise(s1(scores))


def argmax2(scores) -> Column:
    """Index of the larger of two scores, 0 on ties; null when scores are null."""
    return F.when(s1(scores) > s0(scores), F.lit(1)).when(s1(scores).isNotNull() & s0(scores).isNotNull(), F.lit(0))


def softmax(logits) -> Column:
    """Row-wise softmax of an array of logits, shifted by the maximum for stability."""
    arr = col_of(logits)
    m = F.array_max(arr)
    ex = F.transform(arr, lambda x: F.exp(x - m))
    total = F.aggregate(ex, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(ex, lambda x: x / total)


def logsumexp(logits) -> Column:
    arr = col_of(logits)
    m = F.array_max(arr)
    return m + F.log(F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + F.exp(x - m)))


def argmax(arr) -> Column:
    """Index (0-based) of the largest entry, first on ties."""
    a = col_of(arr)
    return (F.array_position(a, F.array_max(a)) - 1).cast("int")
