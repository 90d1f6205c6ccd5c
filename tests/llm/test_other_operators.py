"""Pieces, rules, archives and vectors against plain Python, on made-up rows."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamfeeds.llm import archives, pieces, rules, vectors
from streamfeeds.llm.storage import stored

TEXTS = [None, "", " ", "  a  b\n\n", "ünï ↔ 日本語 😀\tx", "the theory of▁all", "word " * 30_000, "\x00\r\n", "same", "same"]


def test_pieces_round_trip(spark, documents):
    found = pieces.round_trip(documents(enumerate(TEXTS)), pieces.load_vocabulary()).collect()
    # A text that has the mark for white space itself gets a blank in its place.
    assert {r.doc_id for r in found if not r.exact} <= {5}
    assert [r.n_pieces for r in sorted(found)][:2] == [0, 0]


def test_segmentation_is_at_least_as_good_as_the_library_finds():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        data = file.read()
    # The same pieces, with the model type changed to one that maximises scores.
    at = data.rfind(b"\x18\x02")
    library = sentencepiece.SentencePieceProcessor(model_proto=data[:at] + b"\x18\x01" + data[at + 2 :])
    encoder = pieces.Encoder(pieces.load_vocabulary(path))
    rng = random.Random(3)
    for _ in range(2_000):
        word = "".join(rng.choices("theandiouréß.,1", k=rng.randrange(1, 12)))
        ours = np.frombuffer(encoder.encode(word), np.int32).tolist()
        assert sum(map(library.get_score, ours)) >= sum(map(library.get_score, library.encode(word)))


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    phrases = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = collections.Counter(phrases)
    repeated = {i + k for i, phrase in enumerate(phrases) if often[phrase] > 1 for k in range(5)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_rule_counts_and_verdicts(spark, documents):
    rng = random.Random(4)
    texts = [*TEXTS[:6], "a b c d e a b c d e x\nq\nq\n\nq", "# | <a>\r\n \r\n# |"]
    texts += [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(40)]
    table = documents(enumerate(texts))
    usual = rules.usual_rules()
    order = rules.cascade(table, usual)
    assert sorted(order) == sorted(usual)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    found = {r.doc_id: r for r in rules.judge(rules.measures(table), usual, order).collect()}
    for i, text in enumerate(texts):
        counts = _counts(text)
        assert tuple(found[i][name] for name in names) == counts
        assert found[i].base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert not (found[i].base_failed and found[i].kept)
    backwards = rules.judge(rules.measures(table), usual, order[::-1])
    assert {r.doc_id: r.kept for r in backwards.collect()} == {i: r.kept for i, r in found.items()}


def test_archives_give_back_every_page(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "RANGE_CAPTURES", 7)
    monkeypatch.setattr(archives, "PAGES_PER_ARCHIVE", 5)
    long = "é" * 600 + "\r\n\r\nWARC/1.1\r\n\r\n"
    htmls = [None, "", "short", "short", long, long, long, "x" * 1000, "y" * 999, "y" * 999, *(long + str(i) for i in range(20))]
    rows = [(i, f"http://b{i % 3}.example/p?{i % 2}#f" if i % 7 else None, html) for i, html in enumerate(htmls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives.write_archives(archives.with_originals(pages), str(tmp_path / "warc"), F.timestamp_seconds(F.col("page_id")))
    merged = archives.merge_runs(stored(archives.read_runs(spark, str(tmp_path / "warc")), "runs"))
    found = sorted(merged.collect(), key=lambda r: (r.bucket, r.place))
    assert len(found) == len(rows)
    order = [(r.url_key, r.captured, r.page_id) for r in found]
    assert order == sorted(order) and len({r.bucket for r in found}) > 1
    for r in found:
        html = (htmls[r.page_id] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(html), hashlib.sha1(html).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 6) if r.page_id in (4, 5) else ("response", None))


def test_archives_of_no_pages_and_of_repeated_rows(spark, tmp_path):
    schema = "page_id long, url string, html string"
    for name, rows in (("none", []), ("again", [(None, "http://a.example/", "z" * 2000), (3, None, "z" * 2000), (3, None, "z" * 2000)])):
        folder = str(tmp_path / name)
        archives.write_archives(archives.with_originals(spark.createDataFrame(rows, schema)), folder, F.current_timestamp())
        found = archives.merge_runs(stored(archives.read_runs(spark, folder), "runs")).collect()
        assert sorted((r.page_id or 0, r.refers_to) for r in found) == ([(0, 3), (3, None), (3, None)] if rows else [])


def test_loser_tree_merges_any_runs():
    rng = random.Random(5)
    for _ in range(300):
        runs = [sorted(rng.choices(range(9), k=rng.randrange(6))) for _ in range(rng.randrange(9))]
        assert list(archives.LoserTree(runs, lambda x: (x,))) == sorted(sum(runs, []))


@pytest.mark.parametrize("block", [16_384, 100])
def test_nearest_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "VECTOR_BLOCK", block)
    monkeypatch.setattr(vectors, "QUERY_BLOCK", max(5, block // 20))
    rng = np.random.default_rng(6)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((600, 32)).astype(np.float32))]
    rows[7] = (7, rows[3][1])  # a tie
    odd = [(1000, None), (1001, [0.0] * 32), (1002, [float("nan")] * 32), (1003, [None] * 32), (1004, [1.0]), rows[0]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = vectors.search(stored(vectors.index(frame), "index"), F.col("id") % 20 == 0).collect()
    matrix = np.array([v for _, v in rows], np.float32).astype(float)
    hits = 0
    for query in range(0, 600, 20):
        scores = matrix @ matrix[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(600), -scores))[:20]
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 21))
        hits += len({r.vec_id for r in mine} & set(best.tolist()))
    assert hits >= 0.9 * 30 * 20
    assert {r.query_id for r in found} == set(range(0, 600, 20))


def test_scores_and_ties_of_vectors_of_any_length(spark):
    """With as many neighbours asked for as there are, all are found, in exact order."""
    rng = np.random.default_rng(13)
    lengths = 10.0 ** rng.integers(-30, 38, 45)
    matrix = np.round(rng.standard_normal((45, 8)), 1) * lengths[:, None]
    matrix[9], matrix[30], matrix[12] = matrix[4], matrix[4], 3e38
    rows = [(i, x.tolist()) for i, x in enumerate(matrix.astype(np.float32))]
    matrix = np.array([x for _, x in rows])
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    for count in (20, 60):
        found = vectors.search(stored(vectors.index(frame), "index"), F.col("id") % 4 == 0, count).collect()
        for query in range(0, 45, 4):
            scores = (matrix * matrix[query]).sum(1)
            best = [i for i in np.lexsort((np.arange(45), -scores)).tolist() if i != query][:count]
            mine = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
            assert len(mine) == min(count, 44)
            if count == 60:
                assert [r.vec_id for r in mine] == best
                assert [r.score for r in mine] == scores[best].tolist()
            else:
                assert len({r.vec_id for r in mine} & set(best)) >= 18
