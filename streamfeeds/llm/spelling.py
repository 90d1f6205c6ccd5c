"""Group the spelling variants of a corpus's words.

Two words are near if they differ by one inserted, deleted or replaced
character. Near words share their first half or their last half, so each word
meets only those that do. They are searched through a bit-sliced index: for
each position and letter, one bit for each word that has the letter there. A
word is read letter by letter, and a handful of bit operations keep track of all
indexed words at once: those equal so far, and those with one character
replaced, extra or missing so far, whose positions are shifted accordingly.
"""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamfeeds.llm.storage import stored

SHORTEST = 5
LEAST_COUNT = 3
#: Words whose counts a task holds before it hands them on.
COUNTED_WORDS = 500_000
#: Larger groups of words are searched in blocks of about this size.
BLOCK_WORDS = 16_384
_WORD = re.compile(f"[a-zÀ-ÿ]{{{SHORTEST},}}")


def count_words(documents: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n``, how often it occurs, for the runs of Latin letters in all texts.

    A-Z count as a-z. Words of under five letters, or that occur less than
    three times, are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            columns = [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())]
            counts.clear()
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                counts.update(_WORD.findall((value.as_py() or "").encode().lower().decode()))
                if len(counts) >= COUNTED_WORDS:
                    yield counted()
        yield counted()

    found = documents.select(F.col(text).cast("string")).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


class BitIndex:
    """Finds near words among those given, which the answers number by their order."""

    def __init__(self, words: list[str]) -> None:
        self.at: dict[tuple[int, str], int] = defaultdict(int)
        self.sized: dict[int, int] = defaultdict(int)
        for i, word in enumerate(words):
            bit = 1 << i
            self.sized[len(word)] |= bit
            for place, letter in enumerate(word):
                self.at[place, letter] |= bit
        self.all = (1 << len(words)) - 1

    def near(self, word: str, longest: int, head: int = 0) -> int:
        """A bit for each near word, where the longer of both has ``longest`` letters.

        Words that share the first ``head`` letters are left out, if it isn't 0.
        """
        at = self.at.get
        same, replaced, extra, missing, alike = self.all, 0, 0, 0, 0
        for place, letter in enumerate(word):
            here = at((place, letter), 0)
            extra = (extra | same) & at((place + 1, letter), 0)
            missing = missing & at((place - 1, letter), 0) | same
            replaced = replaced & here | same & ~here
            same &= here
            if place + 1 == head:
                alike = same
        if len(word) == longest:
            found = replaced & self.sized.get(longest, 0) | missing & self.sized.get(longest - 1, 0)
        else:
            found = (extra | same) & self.sized.get(longest, 0)
        return found & ~alike


def _groups(word: str) -> Column:
    """The groups in which a word meets its near words, for both lengths the longer can have."""
    size = F.length(word)
    groups = []
    for longest in (size, size + 1):
        half = F.floor((longest - 1) / 2).cast("int")
        groups.append(F.concat(longest.cast("string"), F.lit("<"), F.substring(F.col(word), F.lit(1), half)))
        groups.append(F.concat(longest.cast("string"), F.lit(">"), F.substring(F.col(word), -half, half)))
    return F.explode(F.array(*groups))


def _in_blocks(rows: DataFrame) -> DataFrame:
    """Rows with the ``block`` they are searched in, and whether they are asked for and ``listed`` there.

    In a large group each part of the words asks for each other part.
    """
    sizes = rows.groupBy("group").count().where(F.col("count") > BLOCK_WORDS)
    parts = F.coalesce(F.ceil(F.col("count") / BLOCK_WORDS), F.lit(1)).cast("int")
    rows = rows.join(sizes, "group", "left").withColumn("parts", parts)
    mine = F.pmod(F.hash("word"), "parts")
    rows = rows.select("group", "word", "n", mine.alias("mine"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    same = F.col("mine") == F.col("other")
    asks = F.struct(F.array("mine", "other").alias("block"), F.lit(True).alias("asks"), same.alias("listed"))
    told = F.struct(F.array("other", "mine").alias("block"), F.lit(False).alias("asks"), F.lit(True).alias("listed"))
    both = F.when(same, F.array(asks)).otherwise(F.array(asks, told))
    return rows.select("group", "word", "n", F.inline(both))


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Near words of all words of each block; a block's rows follow each other, most frequent words first."""
    rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
    found = []
    for (group, _), block in itertools.groupby(rows, lambda row: (row[0], tuple(row[3]))):
        block = list(block)
        listed = [(word, n) for _, word, n, _, _, is_listed in block if is_listed]
        if len(block) > 1 and listed:
            index = BitIndex([word for word, _ in listed])
            longest = int(re.match("[0-9]+", group)[0])
            head = (longest - 1) // 2 if group[len(str(longest))] == ">" else 0
            for _, word, _, _, asks, _ in block:
                near = index.near(word, longest, head) if asks else 0
                if near:
                    best, n = listed[(near & -near).bit_length() - 1]
                    found.append((word, near.bit_count(), -n, best))
        if len(found) > 10_000:
            yield pd.DataFrame(found, columns=["word", "n_near", "minus_n", "form"])
            found = []
    yield pd.DataFrame(found, columns=["word", "n_near", "minus_n", "form"])


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``n_near``, and the most frequent near word as ``form`` with ``form_n``.

    Of equally frequent ones the first in code-point order counts. A ``form``
    less than twice as frequent as the word is null.
    """
    blocks = _in_blocks(words.select("word", "n", _groups("word").alias("group")))
    dealt = blocks.repartition("group", "block").sortWithinPartitions("group", "block", F.desc("n"), "word")
    found = dealt.mapInPandas(_search, "word string, n_near long, minus_n long, form string")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("minus_n", "form")).alias("best"))
    joined = words.join(best, "word", "left")
    real = -F.col("best.minus_n") >= 2 * F.col("n")
    return joined.select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(real, F.col("best.form")).alias("form"),
        F.when(real, -F.col("best.minus_n")).alias("form_n"),
    )


def variants(documents: DataFrame, text: str = "text") -> DataFrame:
    """The words of all texts (see ``count_words``) with their near words and what they are variants of.

    Returns word, form, root, n, n_near and form_n: ``form`` as in
    ``near_words``, and ``root`` where following forms ends, or the word itself
    if it has none. A null text has no words.
    """
    words = stored(near_words(stored(count_words(documents, text), "words")), "near-words")
    most = words.agg(F.max("n")).first()[0] or 1
    # Every form is at least twice as frequent as the one before, and each join doubles the way gone.
    longest_way = max(1, math.floor(math.log2(most)))
    ways = words.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(longest_way))):
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ways = stored(ways.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    joined = words.join(ways, "word", "left")
    return joined.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
