"""The corpus jobs over a folder of stored tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfeeds.llm import archives, languages, line_quality, mixing, near_duplicates, packing, pieces
from streamfeeds.llm import repeats, rules, toxicity, vectors, whitening
from streamfeeds.llm.samples import held_out
from streamfeeds.llm.storage import stored
from streamfeeds.session import shared_dir
from streamfeeds.sources import read_table


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    documents = read_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    apart = held_out("doc_id", 3, 1)
    model = languages.fit(documents.where(F.col("doc_id").isNotNull() & ~apart))
    found = languages.identify(documents, model)
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from four fifths of the labelled ones."""
    documents = read_table(spark, data_dir, "documents", "doc_id", "text")
    labels = read_table(spark, data_dir, "labels", "doc_id", "toxic")
    apart = held_out("doc_id", 5, 0)
    found = toxicity.score(documents, toxicity.fit(documents, labels.where(~apart)))
    return found.select("doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good every document is, learned from four fifths of the labelled ones."""
    documents = read_table(spark, data_dir, "documents", "doc_id", "text")
    labels = read_table(spark, data_dir, "labels", "doc_id", "quality")
    apart = held_out("doc_id", 5, 0)
    found = line_quality.score(documents, line_quality.fit(documents, labels.where(~apart)))
    return found.select("doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as the archives have it, with its place in the global capture index.

    The pages have no capture times; each counts as taken page_id seconds
    after the start of 2020.
    """
    pages = read_table(spark, data_dir, "pages", "page_id", "url", "html")
    folder = shared_dir(spark, "archives")
    taken = F.timestamp_seconds(F.lit(1_577_836_800) + F.coalesce("page_id", F.lit(0)))
    archives.write_archives(archives.with_originals(pages), folder, taken)
    merged = archives.merge_runs(stored(archives.read_runs(spark, folder), "capture-runs"))
    first = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    return merged.select(*first, "url_key", "captured", "bucket", "place")


#: Shares of all words that a mixed corpus should have.
MIX = {"good": 0.97, "poor": 0.02, "toxic": 0.01}


def labelled_domains(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``domain`` (toxic, good or poor) of the labelled documents."""
    kind = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return labels.select("doc_id", kind.alias("domain"))


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to take every document so that good, poor and toxic text have the shares of ``MIX``."""
    documents = read_table(spark, data_dir, "documents", "doc_id", "text")
    domains = mixing.learn_domains(documents, labelled_domains(read_table(spark, data_dir, "labels")))
    members = stored(mixing.memberships(documents, domains), "memberships")
    fit = mixing.fit_rates(members, list(domains), MIX, whole="good")
    rate = mixing.rate(fit)
    chances = [F.get("belongs", F.lit(i)).alias(name) for i, name in enumerate(domains)]
    copies = mixing.copies("doc_id", rate)
    return members.select(
        "doc_id", "n_words", *chances, rate.alias("rate"), copies.alias("copies"), F.lit(fit.missed).alias("missed")
    )


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the usual quality rules keep, with the counts behind that."""
    documents = read_table(spark, data_dir, "documents", "doc_id", "text")
    usual = rules.usual_rules()
    judged = rules.judge(rules.measures(documents), usual, rules.cascade(documents, usual))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *counts, "base_failed", "kept")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents have."""
    documents = read_table(spark, data_dir, "documents", "doc_id", "text")
    return repeats.remove_repeats(documents, with_text=False).drop("text", "note")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near-duplicates, and the one of each group to keep."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents", "doc_id", "text"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding, among all embeddings."""
    embeddings = read_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    return vectors.search(stored(vectors.index(embeddings), "vector-index"), F.col("id") % 20 == 0)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, and whether they decode to its exact text."""
    documents = read_table(spark, data_dir, "documents", "doc_id", "text")
    return pieces.round_trip(documents, pieces.load_vocabulary())


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document lies in training sequences of 2,048 tokens."""
    documents = read_table(spark, data_dir, "documents", "doc_id", "text")
    pieces = packing.pack(documents, packing.load_tokenizer())
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    return pieces.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the four widest directions of all embeddings, each of variance 1."""
    embeddings = read_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    found = whitening.whiten(embeddings, components=4)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
