"""Packing, spelling variants and whitening against plain Python and numpy, on made-up rows."""

import collections
import itertools
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from streamfeeds.llm import packing, spelling, whitening


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    signs = [*"abAB' .,1#é́가ßΣσİ日\x85\x1c\t\r\n  ", "<|endoftext|>", "don't", "Straße"]
    odd = ["".join(rng.choices(signs, k=rng.randrange(60))) for _ in range(60)]
    prose = [" ".join("".join(rng.choices("aeiourstln", k=5)) for _ in range(rng.randrange(300))) for _ in range(60)]
    return [None, "", " ", "same", "same", "word " * 3_000, *odd, *prose]


def test_sequences_hold_every_id_once(spark, documents, texts, monkeypatch):
    monkeypatch.setattr(packing, "SEQUENCES", 8)
    tokenizer = packing.load_tokenizer()
    plain = Tokenizer.from_str(tokenizer)
    rows = [*enumerate(texts), (None, "no key"), (3, "a key that is taken")]
    found = packing.pack(documents(rows).coalesce(1), tokenizer, capacity=128).collect()
    by_document, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in found:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        by_sequence[r.sequence_id].append((r.offset, len(ids)))
        if r.doc_id != 3:
            by_document[r.doc_id].append((r.start, ids, r.doc_tokens))
    for i, text in rows:
        if i != 3:
            pieces = sorted(by_document[i])
            ids = [*itertools.chain(*(ids for _, ids, _ in pieces))]
            assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
            assert [start for start, _, _ in pieces] == [0, *itertools.accumulate(len(x) for _, x, _ in pieces[:-1])]
            assert {size for _, _, size in pieces} == {len(ids)}
    used = 0
    for pieces in by_sequence.values():
        pieces.sort()
        assert [at for at, _ in pieces] == [0, *itertools.accumulate(size for _, size in pieces[:-1])]
        assert sum(size for _, size in pieces) <= 128
        used += sum(size for _, size in pieces)
    assert used / len(by_sequence) / 128 > 0.9
    assert packing.pack(documents([]), tokenizer).count() == 0


def test_windows_are_nearly_equal():
    rng = random.Random(8)
    sizes = [rng.randrange(1, 500) for _ in range(300)]
    window_of, sums = packing.difference(sizes, 20)
    assert sorted(np.bincount(window_of, sizes, 20)) == sorted(sums)
    assert sums.max() - sums.min() <= 5
    # Three pieces of 70 don't fit in two windows of 100.
    assert packing.difference([70, 70, 70], 2)[1].tolist() == [140, 70]
    pieces, count = packing.pack_sizes([70] * 200, 100)
    assert count >= 140 and sum(piece[2] for piece in pieces) == 14_000


def _near(a, b):
    """Whether one character inserted, deleted or replaced makes ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("block", [16_384, 5])
def test_variants_equal_brute_force(spark, documents, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    rng = random.Random(9)
    pool = ["".join(rng.choices("abé", k=rng.randrange(3, 10))) for _ in range(250)]
    rows = [" ".join(rng.choices(pool, weights=[1 / i for i in range(1, 251)], k=120)) for _ in range(30)]
    rows += [None, "", "aaaaa,AAAAA-aaaaa1Éaaaa Éaaaa éaaaa Éaaaa", "x" * 100_000, *["aaaaaaa aaaaaaaa"] * 3]
    found = {r.word: r for r in spelling.variants(documents(enumerate(rows))).collect()}
    lower = lambda text: "".join(c.lower() if c < "\x80" else c for c in text or "")
    counts = collections.Counter(word for text in rows for word in re.findall("[a-zÀ-ÿ]+", lower(text)))
    counts = {word: n for word, n in counts.items() if n >= 3 and len(word) >= 5}
    assert {word: r.n for word, r in found.items()} == counts
    forms = {}
    for word, n in counts.items():
        near = sorted((-counts[other], other) for other in counts if _near(word, other))
        form = near[0][1] if near and -near[0][0] >= 2 * n else None
        forms[word] = form
        assert (found[word].n_near, found[word].form, found[word].form_n) == (len(near), form, counts.get(form))
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word].root == root
    assert sum(r.form is not None and r.root != r.form for r in found.values()) > 0
    assert spelling.variants(documents([])).count() == 0


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(10)
    rows = [(i, x.tolist()) for i, x in enumerate((rng.standard_normal((300, 6)) * [5, 4, 3, 2, 1, 0]).astype(np.float32))]
    rows += [(500, rows[0][1]), rows[1], (None, rows[2][1])]  # copies weigh nothing
    odd = [(600, None), (601, [None] * 6), (602, [float("nan")] * 6), (603, [1.0]), (604, [float("inf"), *[0.0] * 5])]
    schema = "vec_id long, embedding array<float>, n string"
    frame = spark.createDataFrame([(*row, "x") for row in rows + odd], schema)
    found = whitening.whiten(frame).collect()
    steps = np.floor(np.array([x for _, x in rows], float) * 256).astype(np.int64)
    distinct = np.unique(steps, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    variances, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert len(found) == len(rows) * 5  # nothing varies in the sixth direction
    for r in found:
        if r.vec_id in (None, 1):
            continue
        x = steps[0 if r.vec_id == 500 else r.vec_id]
        assert r.n == n and r.identity_error < 1e-9
        assert r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, sums, strict=True))
        along = (x - sums / n) @ directions[:, -r.component] / np.sqrt(variances[-r.component])
        assert abs(r.whitened) == pytest.approx(abs(along), abs=1e-9)
        assert r.explained == pytest.approx(variances[-r.component] / variances.sum())
    assert whitening.whiten(frame.limit(0)).count() == 0
    assert whitening.whiten(frame.where("vec_id IN (0, 500)")).count() == 0
    huge = whitening.whiten(spark.createDataFrame([(1, [3e38, 1.0], "x"), (2, [-3e38, 0.0], "x")], schema))
    assert huge.count() == 2


@pytest.mark.parametrize("kind", ["apart", "equal", "repeated", "steep"])
def test_components_of_any_covariance(kind):
    rng = np.random.default_rng(11)
    variances = {"apart": rng.random(40), "equal": np.ones(40), "repeated": np.arange(40) // 10, "steep": 10.0 ** -np.arange(40)}[kind]
    turn = np.linalg.qr(rng.standard_normal((40, 40)))[0]
    matrix = (turn * variances) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.components(matrix)
    assert np.allclose(found, np.linalg.eigvalsh(matrix)[::-1], rtol=0, atol=1e-13 * max(variances))
    assert np.allclose(vectors.T @ vectors, np.eye(40), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13 * max(variances))
