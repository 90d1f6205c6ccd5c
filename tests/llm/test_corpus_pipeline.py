from datetime import datetime, timezone

import pytest

import corpus_pipeline


def test_stages_hand_on_documents(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.columns == columns
        assert 0 < docs.count() <= before
        before = docs.count()
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert encoded.count() == before == encoded.where("exact AND n_pieces = size(piece_ids)").count()


def test_a_copy_takes_no_other_text_of_its_id_along(spark, documents):
    rows = [(1, "the same words in both of these"), (5, "the same words in both of these"), (5, "nothing else is like this text")]
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(rows), "")
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [rows[0], rows[2]]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_other_columns_stay_as_they_are(spark, data_root, stage):
    taken = datetime(2026, 3, 5, 17, 5, 34, 123456, timezone.utc)
    schema = "text string, score double, text_md5 string, row string, doc_id long, taken timestamp, local timestamp_ntz, tags array<string>"
    rows = [(f"text number {i} is like no other", 0.1, None, "x", i, taken, taken.replace(tzinfo=None), ["a", None]) for i in range(9)]
    docs = spark.createDataFrame(rows, schema)
    kept = stage(spark, docs, f"{data_root}/sf0.001")
    assert kept.columns == docs.columns
    found, before = kept.collect(), docs.collect()
    assert found and all(row in before for row in found)


def test_no_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    none = spark.read.parquet(f"{data_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, data_dir).count() == 0
