"""Exact duplicates against grouping in Python, over several deliveries."""

import hashlib

from threatlake.llm import exact

SCHEMA = "doc_id bigint, text string, digest int, number string"


def answers(spark, rows, index):
    frame = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], SCHEMA)
    return [tuple(r) for r in exact.deduplicate(frame, index, buckets=3).collect()]


def test_largest_id_of_each_text_stays(spark, scratch):
    rows = [(k, "same " * (k % 7)) for k in range(60)] + [(60, "A"), (61, "a"), (62, "a "), (63, None), (64, "")]
    rows += [(65, "é" * 30_000), (66, "é" * 30_000)]
    found = answers(spark, rows, f"{scratch}/index")
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    expected = [(i, max(own), len(own), i == max(own), hashlib.sha256(text.encode()).digest())
                for text, own in groups.items() for i in own]
    assert sorted((*r[:4], bytes(r[4])) for r in found) == sorted(expected)


def test_later_deliveries_keep_only_new_texts(spark, scratch):
    index = f"{scratch}/index"
    first = answers(spark, [(1, "a"), (2, "a"), (3, "b")], index)
    assert sorted(first) == sorted(answers(spark, [(1, "a"), (2, "a"), (3, "b")], index))
    later = {r[0]: r[1:4] for r in answers(spark, [(9, "a"), (8, "c"), (7, "c")], index)}
    assert later == {9: (2, 1, False), 8: (8, 2, True), 7: (8, 2, False)}
    stored = spark.read.parquet(f"{index}/digests")
    assert stored.count() == stored.select("digest").distinct().count() == 3
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("digests_")]


def test_one_row_of_each_text_stays_whatever_the_ids(spark, scratch):
    rows = [(5, "a"), (5, "a"), (None, "a"), (None, "b"), (None, "b"), (6, "b"), (None, "c"), (None, "c")]
    found = answers(spark, rows, f"{scratch}/index")
    assert sorted((r[0], r[1], r[2]) for r in found if r[3] and r[0]) == [(5, 5, 3), (6, 6, 3)]
    assert [(r[0], r[1], r[2]) for r in found if r[3] and not r[0]] == [(None, None, 2)]
    assert answers(spark, [], f"{scratch}/other") == []


def test_known_digests_are_not_shuffled(spark, scratch):
    answers(spark, [(1, "a")], f"{scratch}/index")
    with exact.digest_index(spark, f"{scratch}/index") as (name, buckets):
        new = spark.createDataFrame([(b"a",)], "digest binary").repartition(buckets, "digest")
        plan = new.join(spark.table(name).hint("merge"), "digest", "left_anti")._jdf.queryExecution().toString()
    physical = plan.split("== Physical Plan ==")[1]
    assert "SortMergeJoin" in physical and physical.count("Exchange") == 1
