"""Combine overlapping, fallible labellers into one probability per document.

Every labeller votes good, bad or abstains. Expectation-maximisation
estimates, without any true label, how often each labeller gives each vote
on good and on bad documents (Dawid and Skene, 1979). It works on the counts
of the distinct vote patterns -- at most ``3 ** labellers`` rows however
large the corpus is -- so only those counts reach Spark's driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bad, abstain, good.
_CODES = "-0+"
#: Before any estimate, a document with a bad vote is taken to be good with the
#: first chance, any other one with the second.
_START = (0.05, 0.95)
#: Added to every count, so that no vote is ever impossible.
_SMOOTHING = 0.01


def vote(bad: Column, good: Column) -> Column:
    """One labeller's vote; an unknown (null) condition does not hold."""
    return F.when(F.coalesce(bad, F.lit(False)), "-").when(F.coalesce(good, F.lit(False)), "+").otherwise("0")


def estimate(patterns: list[str], counts: list[int], rounds: int = 500, tolerance: float = 1e-9) -> tuple[dict[str, float], np.ndarray]:
    """Posterior probability of "good" for each vote pattern, and the labellers' habits.

    ``habits[j]`` holds labeller ``j``'s chances to vote bad, abstain and vote
    good, first on a bad document, then on a good one. No patterns give no
    posteriors.
    """
    if not patterns:
        return {}, np.empty((0, 2, 3))
    votes = np.array([[_CODES.index(c) for c in p] for p in patterns])
    weight = np.asarray(counts, dtype=float)
    one_hot = np.eye(3)[votes]
    good = np.where((votes == 0).any(axis=1), *_START)
    for _ in range(rounds):
        classes = np.stack([1 - good, good], axis=1) * weight[:, None]
        seen = np.einsum("pjv,pc->jcv", one_hot, classes) + _SMOOTHING
        habits = seen / seen.sum(axis=2, keepdims=True)
        shares = classes.sum(axis=0) + _SMOOTHING
        evidence = np.einsum("pjv,jcv->pc", one_hot, np.log(habits)) + np.log(shares)
        before, good = good, 1 / (1 + np.exp(np.clip(evidence[:, 0] - evidence[:, 1], -500, 500)))
        if np.abs(good - before).max() < tolerance:
            break
    return dict(zip(patterns, good.tolist())), habits


def pattern_posteriors(voted: DataFrame, pattern: str) -> dict[str, float]:
    """Count the vote patterns of all rows in Spark and estimate each one's posterior."""
    seen = voted.groupBy(pattern).count().orderBy(pattern).collect()
    return estimate([r[0] for r in seen], [r[1] for r in seen])[0]


def posterior_column(posteriors: dict[str, float], pattern: Column) -> Column:
    """Look each row's vote pattern up in the estimated posteriors."""
    if not posteriors:
        return F.lit(None).cast("double")
    entries = [F.lit(x) for item in posteriors.items() for x in item]
    return F.element_at(F.create_map(*entries), pattern)
