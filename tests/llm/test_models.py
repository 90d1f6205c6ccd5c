"""Scorers on held-out, made-up texts, and on odd values."""

import itertools
import random
import warnings

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamfeeds.llm import languages, line_quality, mixing, toxicity

ODD = [(900, None), (901, ""), (902, " \n "), (903, "12 34"), (904, "word " * 20_000), (904, "word " * 20_000), (None, "a b")]
SYLLABLES = {"xx": ["ka", "to", "mi", "ru"], "yy": ["sch", "ei", "ung", "ver"]}


def _prose(rng, lang, count=80):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(count))


def test_languages(spark):
    rng = random.Random(1)
    rows = [(i, _prose(rng, lang), lang) for i in range(120) for lang in [("xx", "yy")[i % 2]]]
    known = spark.createDataFrame(rows[:80], "doc_id long, text string, lang string")
    asked = spark.createDataFrame([row[:2] for row in rows[80:]] + ODD, "doc_id long, text string")
    found = {r.doc_id: r for r in languages.identify(asked, languages.fit(known)).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[80:])
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (900, 901, 902, 903))
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = languages.fit(known.limit(0))
    assert {r.lang_pred for r in languages.identify(asked, nothing).collect()} == {"und"}


@pytest.fixture(scope="module")
def judged(spark):
    """Texts, half with insults made up for this test, and every fourth of shouted lines."""
    rng = random.Random(2)
    rows = []
    for i in range(400):
        words = _prose(rng, "xx").split()
        if i % 2:
            for _ in range(4):
                words.insert(rng.randrange(len(words)), rng.choice(["gorblat", "snivelwort", "dungpate"]))
        lines = [" ".join(words[at : at + 10]) for at in range(0, len(words), 10)]
        if i % 4 == 0:
            lines = [line.upper().replace(" ", "!! ") for line in lines]
        rows.append((i, "\n".join(lines), int(i % 4 != 0), i % 2))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


@pytest.mark.parametrize(("scorer", "label"), [(toxicity, "toxic"), (line_quality, "quality")])
def test_scores_on_texts_that_were_not_learned(spark, judged, scorer, label):
    model = scorer.fit(judged.select("doc_id", "text"), judged.where("doc_id < 300").select("doc_id", label))
    scored = scorer.score(judged.where("doc_id >= 300"), model).join(judged, "doc_id")
    right = scored.where((F.col("score") >= 0.5) == (F.col(label) == 1)).count()
    assert right >= 95
    odd = scorer.score(spark.createDataFrame(ODD, "doc_id long, text string"), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    unlabelled = scorer.fit(judged, judged.select("doc_id", label).limit(0))
    assert {r.score for r in scorer.score(judged, unlabelled).collect()} == {0.0}


def test_equally_frequent_words_always_make_the_same_dictionaries():
    words = [f"word{i}" for i in range(40)]
    toxic, ordinary = toxicity.train_dictionaries([], [" ".join(words[:20]), " ".join(words[20:])])
    assert toxic == ordinary
    assert toxic.decode().split() == words[::-1]


def test_rates_bring_domains_to_their_targets(spark, judged, tmp_path):
    labelled = judged.where("doc_id < 300").select("doc_id", F.when(F.col("quality") == 1, "good").otherwise("poor").alias("domain"))
    domains = mixing.learn_domains(judged, labelled)
    odd = spark.createDataFrame(ODD, "doc_id long, text string")
    members = mixing.memberships(judged.select("doc_id", "text").union(odd), domains)
    members.write.parquet(str(tmp_path / "members"))
    members = spark.read.parquet(str(tmp_path / "members"))
    rate = mixing.rate(mixing.fit_rates(members, list(domains), {"good": 0.9, "poor": 0.1}, whole="good"))
    assert members.where(rate < 0).count() == 0
    words = [F.sum(F.col("n_words") * F.get("belongs", F.lit(i)) * rate) for i in (0, 1)]
    good, poor = members.agg(*words).first()
    assert good / (good + poor) == pytest.approx(0.9, abs=0.001)
    assert mixing.fit_rates(members.limit(0), list(domains), {"good": 0.9, "poor": 0.1}, whole="good") == ([], 0)


@pytest.mark.parametrize("poor", [0.3, 0.0])
def test_rates_come_as_close_to_the_targets_as_any(spark, poor):
    """Against the best of all choices of texts that are left out, each solved exactly."""
    rng = np.random.default_rng(3)
    good = rng.uniform(0.2, 0.9, 7)
    belongs = np.stack([good, 1 - good], 1)
    n_words = rng.integers(10, 500, 7)
    rows = [(int(n), b.tolist()) for n, b in zip(n_words, belongs)]
    members = spark.createDataFrame(rows, "n_words long, belongs array<double>")
    with warnings.catch_warnings(record=True) as told:
        warnings.simplefilter("always")
        fit = mixing.fit_rates(members, ["good", "poor"], {"good": 1 - poor, "poor": poor}, whole="good")
    rates = np.array([r[0] for r in members.select(mixing.rate(fit)).collect()])
    parts = belongs.T * n_words
    wanted = np.array([1, poor / (1 - poor)]) * parts[0].sum()
    weight = np.linalg.inv(parts @ belongs)
    distance = lambda rates: (wanted - parts @ rates) @ weight @ (wanted - parts @ rates)
    root = np.linalg.cholesky(weight).T
    best = distance(np.zeros(7))
    for chosen in itertools.product([False, True], repeat=7):
        some = np.zeros(7)
        if any(chosen):
            some[list(chosen)] = np.linalg.lstsq(root @ parts[:, chosen], root @ wanted, rcond=None)[0]
        if some.min() >= 0:
            best = min(best, distance(some))
    assert rates.min() >= 0
    assert distance(rates) <= 1.02 * best + 1e-6 * distance(np.zeros(7))
    assert any("meet the targets" in str(one.message) for one in told) == (fit.missed > mixing.CLOSE_ENOUGH)
    assert fit.missed == pytest.approx(np.abs(wanted - parts @ rates).max() / wanted.sum(), abs=1e-6)
