"""Fit sampling rates that bring a corpus to target shares of its domains.

No text belongs to one domain alone. A naive Bayes classifier, learned from a
table of labelled texts, gives each text a probability for every domain. The
rates are then fitted by least squares, so that the expected words of each domain,
summed over all texts, match the targets. The method is projected gradient descent:
each step moves the rate of every text against the gradient and cuts it at zero.
A text's part of the gradient is the product of its probabilities and of one number
per domain. So its rate follows from those few numbers of every step. It is never
stored, and a step takes one aggregation over the corpus.

Everything is a DataFrame expression; texts never leave the JVM.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamfeeds.llm.samples import labelled_texts

#: Words are hashed to so many buckets; bucket 0 is for a word said twice running.
BUCKETS = 4_096
PER_DOMAIN = 2_000
#: Words of one text depend on each other: however long it is, they count as
#: no more evidence than so many independent ones.
EVIDENCE_WORDS = 50.0
#: Half of the steps are long ones, the others are certain not to lead away from the targets.
STEPS = 60
CLOSE_ENOUGH = 1e-4
#: The fit ends once a step leaves more than this share of the distance.
LITTLE_CLOSER = 0.999


def word_buckets(text: str) -> Column:
    """The bucket of each word of ``text``; a null text has none."""
    words = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(r"([^\x20\x09-\x0D]+)"), F.lit(1))
    bucket = lambda word: (F.pmod(F.xxhash64(word), F.lit(BUCKETS - 1)) + 1).cast("int")
    hashed = F.transform(words, bucket)
    # A one-element array holds the buckets, so that they are computed once.
    again = lambda all_: F.transform(all_, lambda x, i: F.when(x == F.get(all_, i - 1), 0).otherwise(x))
    return F.get(F.transform(F.array(hashed), again), F.lit(0))


def learn_domains(
    documents: DataFrame, labelled: DataFrame, domain: str = "domain", key: str = "doc_id", text: str = "text"
) -> dict[str, list[float]]:
    """For each domain, its log prior and the log probability of each bucket.

    Learned from about ``PER_DOMAIN`` texts of each domain in ``labelled``,
    which has ``key`` and ``domain``.
    """
    common = {row[0]: row[1] for row in labelled.where(F.col(domain).isNotNull()).groupBy(domain).count().collect()}
    sample = labelled_texts(documents, labelled, domain, PER_DOMAIN, key=key, text=text)
    words = sample.select(F.col(domain).alias("domain"), F.explode(word_buckets(text)).alias("bucket"))
    counts = {name: np.ones(BUCKETS) for name in common}
    for name, bucket, n in words.groupBy("domain", "bucket").count().collect():  # at most BUCKETS for each domain
        counts[name][bucket] += n
    total = sum(common.values())
    return {
        name: [math.log(common[name] / total), *np.log(n / n.sum()).tolist()] for name, n in sorted(counts.items())
    }


def memberships(
    documents: DataFrame, domains: Mapping[str, Sequence[float]], key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``n_words`` and ``belongs``: a probability for each domain, in order."""
    read = documents.select(F.col(key), word_buckets(text).alias("buckets"))
    n_words = F.size("buckets")
    scores = []
    for prior, *weights in domains.values():
        # One text constant, which Spark turns into an array once for a query.
        table = F.split(F.lit(" ".join(map(repr, weights))), " ").cast("array<double>")
        evidence = F.aggregate("buckets", F.lit(0.0), lambda total, x: total + F.get(table, x))
        scores.append(prior + evidence * F.least(F.lit(1.0), EVIDENCE_WORDS / F.greatest(n_words, F.lit(1))))
    scored = read.select(key, n_words.cast("long").alias("n_words"), F.array(*scores).alias("scores"))
    shifted = scored.withColumn("scores", F.transform("scores", lambda x: F.exp(x - F.array_max("scores"))))
    whole = F.aggregate("scores", F.lit(0.0), lambda total, x: total + x)
    return shifted.select(key, "n_words", F.transform("scores", lambda x: x / whole).alias("belongs"))


class Fit(NamedTuple):
    """What each step adds to the rate of a text that belongs to one domain alone, for every domain;
    and the largest difference of a domain from its target, as a share of all words wanted."""

    steps: list[list[float]]
    missed: float


def rate(fit: Fit) -> Column:
    """A text's rate: 1, moved by every step for the domains that it belongs to, and never below 0."""
    now = F.lit(1.0)
    for step in fit.steps:
        for i, x in enumerate(step):
            now = now + F.get("belongs", F.lit(i)) * x
        now = F.greatest(F.lit(0.0), now)
    return now


def fit_rates(members: DataFrame, domains: Sequence[str], targets: Mapping[str, float], whole: str) -> Fit:
    """Rates with which the expected words of every domain match ``targets``.

    ``targets`` are shares of all words of the mixed corpus. It is so large that
    the domain ``whole`` keeps the words it has, and the others adapt to it.
    Domains that no labelled text has are left out of the targets.
    ``members`` is read once for each step, so it should be a stored table.
    Without any words, all rates are 1. If no rates meet the targets, those that
    come closest are returned with a warning, and ``missed`` says by how much.
    """
    shares = np.array([targets.get(name, 0.0) for name in domains])
    if whole not in domains or not targets.get(whole):
        return Fit([], 0.0)  # nothing to measure the others by
    steps: list[list[float]] = []
    totals, every = _totals(members, steps, len(domains))
    if not totals.sum():
        return Fit([], 0.0)
    wanted = shares * totals[domains.index(whole)] / targets[whole]

    # Differences are weighted so that a step of length 1 is the longest that never leads away from the targets.
    def distance(totals: np.ndarray) -> float:
        return float((wanted - totals) @ _solve(every, wanted - totals))

    moving = every
    best = (distance(totals), totals, steps)
    for number in range(STEPS):
        if np.abs(wanted - totals).max() <= CLOSE_ENOUGH * wanted.sum():
            break
        if number == STEPS // 2:
            _, totals, steps = best
        # Texts at rate 0 don't answer to a step, so the others can take a longer one.
        scale = moving if number < STEPS // 2 and moving.any() else every
        steps = [*steps, _solve(scale, wanted - totals).tolist()]
        totals, moving = _totals(members, steps, len(domains))
        found = (distance(totals), totals, steps)
        if number >= STEPS // 2 and found[0] > LITTLE_CLOSER * best[0]:
            break
        best = min(best, found, key=lambda one: one[0])
    _, totals, steps = best
    missed = float(np.abs(wanted - totals).max() / wanted.sum())
    if missed > CLOSE_ENOUGH:
        warnings.warn(f"no rates found that meet the targets: a domain differs by {missed:.2%} of all words", stacklevel=2)
    return Fit(steps, missed)


def _totals(members: DataFrame, steps: list[list[float]], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The expected words of each domain, and how those of texts with a rate above 0 answer to a step."""
    belongs = [F.get("belongs", F.lit(i)) for i in range(size)]
    rated = members.select("n_words", "belongs", rate(Fit(steps, 0.0)).alias("rate"))
    totals = [F.sum(F.col("n_words") * x * F.col("rate")) for x in belongs]
    answers = [F.sum(F.when(F.col("rate") > 0, F.col("n_words") * x * y)) for x in belongs for y in belongs]
    row = np.array([x or 0.0 for x in rated.agg(*totals, *answers).first()])
    return row[:size], row[size:].reshape(size, size)


def _solve(answers: np.ndarray, missing: np.ndarray) -> np.ndarray:
    """The step that makes up for ``missing``; domains that no text tells apart share it."""
    return np.linalg.solve(answers + 1e-9 * np.trace(answers) * np.eye(len(missing)), missing)


def copies(key: str, rate: Column) -> Column:
    """How often to take a text: its rate, rounded up or down by a hash of ``key``."""
    return F.floor(rate + F.pmod(F.xxhash64(F.col(key), F.lit("mix")), F.lit(1 << 20)) / (1 << 20)).cast("int")
