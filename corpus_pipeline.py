"""From raw documents to token ids for training, stage by stage.

Each stage gets the documents that the one before kept. All but the last return
the same columns, and each works on documents of any size and on none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfeeds.llm import mixing, near_duplicates, pieces, repeats, toxicity
from streamfeeds.llm.queries import MIX, labelled_domains
from streamfeeds.llm.storage import stored
from streamfeeds.session import shared_dir
from streamfeeds.sources import read_table


#: Times as JSON, to the microsecond.
_EXACT = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _rows(docs: DataFrame) -> DataFrame:
    """Whole rows as one column beside their text, to get them back unchanged."""
    return docs.select(F.struct(*docs.columns).alias("row"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely ordinary than toxic."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels", "doc_id", "toxic"))
    others = F.struct(*[name for name in docs.columns if name != "text"]).alias("row")
    scored = toxicity.score(docs.select(others, "text"), model, key="row", with_text=True)
    return scored.where("score < 0.5").select("text", "row.*").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, and of each repeated row."""
    # By text, too: another text with the same doc_id may be the only one of its kind.
    copies = near_duplicates.near_duplicates(docs, with_md5=True).where("NOT kept")
    copies = copies.select(F.col("doc_id").alias("copy_id"), F.col("text_md5").alias("copy_md5")).distinct()
    is_copy = (docs["doc_id"] == copies["copy_id"]) & (F.md5(docs["text"]) == copies["copy_md5"])
    return docs.join(copies, is_copy, "left_anti").dropDuplicates(["doc_id", "text"])


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 50 bytes or more that earlier ones have."""
    others = [name for name in docs.columns if name not in ("doc_id", "text")]
    noted = docs.select("doc_id", "text", F.to_json(F.struct(F.lit(0).alias("_"), *others), _EXACT).alias("note"))
    kept = repeats.remove_repeats(noted, note="note")
    schema = docs.select(*others).schema
    row = kept.select("doc_id", "text", F.from_json("note", schema, _EXACT).alias("row")).select("doc_id", "text", "row.*")
    if "n_chars" in others:
        row = row.withColumn("n_chars", F.length("text").cast(schema["n_chars"].dataType))
    return row.select(docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fewer poor documents, so that good text has its share; no document is repeated."""
    # Toxic documents are gone by now, and what they looked like doesn't matter here.
    labelled = labelled_domains(read_table(spark, sf_dir, "labels")).where("domain <> 'toxic'")
    domains = mixing.learn_domains(docs, labelled)
    if not domains:
        return docs
    members = stored(mixing.memberships(_rows(docs), domains, key="row"), "memberships")
    rate = mixing.rate(mixing.fit_rates(members, list(domains), MIX, whole="good"))
    return members.where(mixing.copies("row.doc_id", rate) > 0).select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of every document."""
    return pieces.round_trip(docs, pieces.load_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeats),
    ("mixing", mix_domains),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each reads what the one before wrote."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = shared_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
