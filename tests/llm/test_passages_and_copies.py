"""Repeated passages and near-duplicates against brute force, on made-up texts."""

import hashlib
import random

import pytest

from streamfeeds.llm import near_duplicates as near_duplicates_module
from streamfeeds.llm.near_duplicates import near_duplicates
from streamfeeds.llm.repeats import remove_repeats

WORDS = ["ab", "cde", "fé", "ghij", "k", "lmn", "opq", "日本", "Rst", "uv"]


def _corpus(seed):
    """Texts with shared passages, light edits, repeated rows and odd values."""
    rng = random.Random(seed)
    prose = lambda n: " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))
    passage, base = prose(30), prose(60).split(" ")
    rows = [(100 - i, prose(rng.randrange(1, 40)) + "\n" + passage * (i % 3) + prose(3)) for i in range(30)]
    for i in range(25):
        words = list(base)
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = "new" + str(rng.randrange(99))
        rows.append((200 + i, " ".join(words)))
    rows += [(300, None), (301, ""), (302, " \n\t"), (303, "one two"), (304, "ONE  two"), (305, "be " * 3000)]
    return [*rows, rows[0], rows[0], (rows[1][0], "another text with a key that is taken"), (None, passage)]


def _without_repeats(rows):
    first = {}
    for i, text in sorted((i, (text or "").encode()) for i, text in rows if i is not None):
        for at in range(len(text) - 49):
            first.setdefault(text[at : at + 50], i)
    found = []
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 49) if i is not None else ():
            if first[data[at : at + 50]] < i:
                gone[at : at + 50] = b"\1" * 50
        spans = sum(1 for at in range(len(gone)) if gone[at] and not (at and gone[at - 1]))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        found.append((i, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(found, key=str)


@pytest.mark.parametrize("group_bytes", [4_000_000, 3_000])
def test_repeats_equal_brute_force(spark, documents, monkeypatch, group_bytes):
    monkeypatch.setattr("streamfeeds.llm.repeats.GROUP_BYTES", group_bytes)
    rows = _corpus(1)
    found = remove_repeats(documents(rows)).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert sorted(map(tuple, found.collect()), key=str) == _without_repeats(rows)


def _components(rows):
    sets, parent = {}, {}
    for i, text in rows:
        words = "".join(c.lower() if c < "\x80" else c for c in text or "").split()
        grams = {tuple(words[at : at + 5]) for at in range(len(words) - 4)} or ({tuple(words)} if words else set())
        sets.setdefault(i, []).append(grams)
        parent[i] = i

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    flat = [(i, grams) for i, several in sets.items() for grams in several]
    for i, a in flat:
        for j, b in flat:
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: root(i) for i in parent}


@pytest.mark.parametrize("block", [1_024, 7])
def test_near_duplicates_equal_brute_force(spark, documents, monkeypatch, block):
    monkeypatch.setattr("streamfeeds.llm.near_duplicates.BLOCK", block)
    rows = _corpus(2)
    found = near_duplicates(documents(rows)).collect()
    assert len(found) == len(rows)
    want = _components([row for row in rows if row[0] is not None])
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == want
    assert all(r.kept == (r.doc_id is None or r.doc_id == r.component_id) for r in found)


def test_near_duplicates_among_widely_shared_passages(spark, documents):
    """Two similar texts share every band of their sketches with an earlier text unlike both."""
    pool = [" ".join(f"w{random.Random(i * 100 + j).randrange(10**6)}" for j in range(100)) for i in range(40)]
    unlike = [random.Random(seed).sample(pool, 12) for seed in (5261, 1251, 3176, 3399, 5539, 103, 190, 1041, 6122)]
    one = random.Random(100196).sample(pool, 12)
    other = [*one[:-1], next(passage for passage in pool if passage not in one)]
    rows = [(i, " ".join(chosen)) for i, chosen in enumerate([*unlike, one, other])]
    want = _components(rows)
    assert want == {**{i: i for i in range(10)}, 10: 9}
    assert {r.doc_id: r.component_id for r in near_duplicates(documents(rows)).collect()} == want


def test_short_texts_that_share_few_words_are_not_compared(spark, documents, monkeypatch):
    compared, links = [], near_duplicates_module._links
    monkeypatch.setattr(near_duplicates_module, "_links", lambda texts, some: compared.append(some) or links(texts, some))
    rng = random.Random(4)
    rows = [(i, "all of them begin so " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(12))) for i in range(300)]
    rows += [(300 + i, f"{text} more") for i, text in rows[:3]]
    found = {r.doc_id: r.component_id for r in near_duplicates(documents(rows)).collect()}
    assert found == {**{i: i for i in range(300)}, 300: 0, 301: 1, 302: 2}
    assert sorted(r.id for r in compared[0].collect()) == [0, 1, 2, 300, 301, 302]


def test_no_documents(spark, documents):
    assert near_duplicates(documents([])).count() == 0
    assert remove_repeats(documents([])).count() == 0
