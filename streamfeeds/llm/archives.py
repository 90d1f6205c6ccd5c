"""Write pages to WARC archives, read them back, and index their captures.

Payloads that several pages share are written once, as a response; the other
pages get revisit records that refer to it. Archives are written by Spark's own
writer, one record to a row, so a lost executor's files are never left behind.

An index of captures is built by an external merge. The captures of an archive,
sorted, are a run. Each run is cut at sampled keys into ranges, and for every
range a loser tree merges the pieces of all runs, so the histories of all pages
come out in one global order by URL key and time.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Smaller payloads are always written in full.
#: The format's name for a revisit with the payload of another record.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LEAST_SHARED_BYTES = 1_000
PAGES_PER_ARCHIVE = 2_000
#: Captures of a merged range, about.
RANGE_CAPTURES = 50_000
SAMPLES_PER_RANGE = 20

CAPTURE = (
    "url_key string, captured string, page_id bigint, payload_bytes bigint, "
    "payload_digest string, record_type string, refers_to bigint"
)
_ORDER = ["url_key", "captured", "page_id"]
_BREAK = "\r\n"


def url_key(url: Column) -> Column:
    """The host's labels from the last to the first, then path and query: ``com,example)/a?b``."""
    rest = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://|#.*$", "")
    host = F.regexp_extract(rest, r"^([^/?:]*)", 1)
    path = F.regexp_replace(rest, r"^[^/?]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), path)


def with_originals(pages: DataFrame) -> DataFrame:
    """Add ``digest``, ``size`` and ``refers_to`` to pages (page_id, url, html).

    Of pages with equal payloads of at least ``LEAST_SHARED_BYTES``, the one
    with the largest page_id is the original, and the others refer to it. A
    row repeated with the original's page_id is an original, too.
    """
    html = F.coalesce("html", F.lit(""))
    size = F.octet_length(html).cast("long")
    hashed = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"), size.alias("size"))
    # Only the digests are grouped, and only those of several pages are joined.
    shared = (
        hashed.where(F.col("size") >= LEAST_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
        .select("digest", "original")
    )
    other = F.when(F.col("size") >= LEAST_SHARED_BYTES, F.col("original"))
    refers = F.when(other != F.coalesce("page_id", F.lit(-1)), other)
    return hashed.join(shared, "digest", "left").withColumn("refers_to", refers).drop("original")


def _text(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(""))


def write_archives(pages: DataFrame, path: str, captured: Column) -> None:
    """Write a WARC record for every row of ``with_originals`` to gzipped files in ``path``.

    ``captured`` gives the time of each capture. A null page_id or URL is
    written as an empty header. Line breaks in a URL become blanks.
    """
    revisit = F.col("refers_to").isNotNull()
    payload = F.when(revisit, "").otherwise(F.col("html"))
    headers = F.concat_ws(
        _BREAK,
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), _text(F.col("page_id")), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.date_format(captured, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(_text(F.col("url")), r"[\r\n]", " ")),
        F.concat(F.lit("X-URL-Key: "), F.regexp_replace(url_key(F.col("url")), r"[\r\n]", " ")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.concat(F.lit("X-Payload-Length: "), F.col("size").cast("string")),
        F.when(revisit, F.lit(f"WARC-Profile: {SAME_PAYLOAD}")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), _text(F.col("refers_to")), F.lit(">"))),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.octet_length(payload).cast("string")),
    )
    # The writer ends every row with the two line breaks that end a record.
    (
        pages.select(F.concat(headers, F.lit(_BREAK * 2), payload).alias("value"))
        .write.option("lineSep", _BREAK * 2)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", PAGES_PER_ARCHIVE)
        .text(path)
    )


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and payload of each record of a gzipped archive."""
    data = gzip.decompress(archive)
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        version, *lines = data[at:end].decode().split(_BREAK)
        if not version.startswith("WARC/"):
            raise ValueError(f"no record starts at byte {at}")
        headers = dict(line.split(": ", 1) for line in lines)
        start = end + 4
        at = start + int(headers["Content-Length"])
        yield headers, data[start:at]
        at += 4


def _page(name: str | None) -> int | None:
    digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def captures(archive: bytes) -> list[tuple]:
    """A run: the captures of one archive (``CAPTURE``), sorted.

    The digest and size of a response come from the payload that was read; a
    payload that differs from its record's digest is an error.
    """
    run = []
    for headers, payload in records(archive):
        digest, size = headers["WARC-Payload-Digest"].removeprefix("sha1:"), int(headers["X-Payload-Length"])
        if headers["WARC-Type"] == "response" and (hashlib.sha1(payload).hexdigest(), len(payload)) != (digest, size):
            raise ValueError(f"the payload of {headers['WARC-Record-ID']} is damaged")
        ids = _page(headers["WARC-Record-ID"]), _page(headers.get("WARC-Refers-To"))
        run.append((headers["X-URL-Key"], headers["WARC-Date"], ids[0], size, digest, headers["WARC-Type"], ids[1]))
    run.sort(key=_sort_key)
    return run


def _sort_key(capture: Sequence) -> tuple:
    """URL key, then time, then page; a null page comes first."""
    return capture[0], capture[1], capture[2] is not None, capture[2] or 0


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """Every capture in the archives of ``path``, with its ``run`` and its place ``nth`` there."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["url_key", "captured", "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"], strict=True):
                found = pd.DataFrame(captures(content), columns=names)
                found = found.astype({"page_id": "Int64", "refers_to": "Int64"})
                yield found.assign(run=name.rsplit("/", 1)[-1], nth=range(len(found)))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")
    return files.mapInPandas(run, f"{CAPTURE}, run string, nth int")


class LoserTree:
    """Merges sorted runs: each inner node keeps the loser of its match, node 0 the winner."""

    def __init__(self, runs: Sequence[Sequence], key):
        self.runs, self.key, self.size = runs, key, len(runs)
        self.places = [0] * self.size
        self.heads = [self._head(i) for i in range(self.size)]
        self.losers = [-1] * max(self.size, 1)
        for i in range(self.size):
            self._replay(i)

    def _head(self, i: int) -> tuple:
        """Sorts after every other once the run is used up."""
        at = self.places[i]
        return (0, self.key(self.runs[i][at]), i) if at < len(self.runs[i]) else (1, (), i)

    def _replay(self, winner: int) -> None:
        """Play ``winner`` against the losers on its way up; an empty node waits for its rival."""
        node = (winner + self.size) // 2
        while node:
            loser = self.losers[node]
            if loser < 0:
                self.losers[node] = winner
                return
            if self.heads[loser] < self.heads[winner]:
                self.losers[node], winner = winner, loser
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator:
        while self.size and not self.heads[self.losers[0]][0]:
            winner = self.losers[0]
            yield self.runs[winner][self.places[winner]]
            self.places[winner] += 1
            self.heads[winner] = self._head(winner)
            self._replay(winner)


def merge_runs(runs: DataFrame) -> DataFrame:
    """All captures with ``bucket`` and ``place``: sorted by both, they are in global order.

    ``runs`` is read three times, so it should be a stored table. Ranges are
    cut by URL key, time and page together; captures of one URL may fill many.
    """
    total = runs.count()
    ranges = max(1, -(-total // RANGE_CAPTURES))
    share = min(1.0, ranges * SAMPLES_PER_RANGE / max(total, 1))
    sample = sorted((tuple(row) for row in runs.sample(share, seed=17).select(*_ORDER).collect()), key=_sort_key)
    cuts = [sample[len(sample) * i // ranges] for i in range(1, ranges)] if sample else []

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from bisect import bisect_right

        keys = [_sort_key(x) for x in cuts]
        for batch in batches:
            rows = zip(batch["url_key"], batch["captured"], batch["page_id"].astype(object), strict=True)
            found = [bisect_right(keys, _sort_key((a, b, None if pd.isna(c) else int(c)))) for a, b, c in rows]
            yield batch.assign(bucket=found)

    def merge(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.reset_index(drop=True)
        ids = [None if pd.isna(x) else int(x) for x in group["page_id"]]
        rows = list(zip(group["url_key"], group["captured"], ids, range(len(group)), strict=True))
        # Rows of a run may have been moved in any order; their places restore it.
        pieces = [[rows[i] for i in piece.sort_values().index] for _, piece in group["nth"].groupby(group["run"])]
        order = [row[3] for row in LoserTree(pieces, _sort_key)]
        return group.iloc[order].assign(place=range(len(order))).drop(columns=["run", "nth"])

    placed = runs.mapInPandas(cut, f"{CAPTURE}, run string, nth int, bucket int")
    return placed.groupBy("bucket").applyInPandas(merge, f"{CAPTURE}, bucket int, place int")
