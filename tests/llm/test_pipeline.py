"""The corpus pipeline over the smallest stored tables, and each stage on odd rows."""

import os

import pytest

import corpus_pipeline

ROOT = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, Predicted int, row string"
FILTERS = [corpus_pipeline.keep_good, corpus_pipeline.drop_toxic, corpus_pipeline.drop_near_copies]


def test_stages_clean_and_pack(spark):
    packed = corpus_pipeline.run(spark, ROOT)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    stored = {r.doc_id for r in spark.read.parquet(f"{ROOT}/documents.parquet").select("doc_id").collect()}
    assert ids < stored and len(ids) > len(stored) / 2


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Clean documents under their own, a repeated and no id, an exact copy, and rows without a text."""
    good = [r.text for r in spark.sql(
        f"SELECT d.text FROM parquet.`{ROOT}/documents.parquet` d JOIN parquet.`{ROOT}/labels.parquet` l USING (doc_id) "
        "WHERE l.quality = 1 AND l.toxic = 0 AND length(d.text) > 1500 ORDER BY doc_id LIMIT 6").collect()]
    ids = [1, 1, 2, None, None, 3]
    rows = [(i, t, None, "web", len(t), f"own {k}", k, "r") for k, (i, t) in enumerate(zip(ids, good, strict=True))]
    return [*rows, rows[2], (7, None, None, None, None, None, None, None), (8, "", None, None, 0, None, None, None)]


@pytest.mark.parametrize("stage", FILTERS)
def test_filters_judge_rows_and_pass_all_columns_on(spark, odd_rows, stage):
    docs = spark.createDataFrame(odd_rows, SCHEMA)
    kept = stage(spark, docs, ROOT)
    assert kept.schema == docs.schema
    found = [tuple(r) for r in kept.collect()]
    assert set(found) <= set(odd_rows) and set(odd_rows[:6]) <= set(found)
    if stage is corpus_pipeline.drop_near_copies:
        assert len(found) == 7  # the copy goes, and one of the two rows without words
    assert stage(spark, docs.limit(0), ROOT).count() == 0


def test_other_stages_take_odd_rows(spark, odd_rows):
    docs = spark.createDataFrame([*odd_rows, (9, "mail ab.cd@mail.example.com on 2024-01-15 12:30:45", *odd_rows[0][2:])], SCHEMA)
    hidden = corpus_pipeline.hide_personal_data(spark, docs, ROOT)
    assert hidden.schema == docs.schema and hidden.count() == docs.count()
    changed = hidden.where("doc_id = 9").first()
    assert (changed.text, changed.n_chars) == ("mail [EMAIL] on 2024-01-15 12:30:45", 35)
    assert hidden.where("score = 'own 4' AND Predicted = 4").count() == 1
    packed = corpus_pipeline.pack_sequences(spark, docs, ROOT)
    assert packed.where("start = 0").count() == docs.count()
    for stage in (corpus_pipeline.hide_personal_data, corpus_pipeline.pack_sequences):
        assert stage(spark, docs.limit(0), ROOT).count() == 0
