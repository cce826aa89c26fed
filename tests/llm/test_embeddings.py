"""Embedding links against brute force, with copies, unusable vectors and another length."""

import numpy as np

from threatlake.llm import embeddings


def test_links_match_brute_force(spark):
    draw = np.random.default_rng(0)
    centres = draw.normal(size=(150, 16))
    at = np.concatenate([centres, centres[:20].repeat(12, 0) + draw.normal(size=(240, 16)) * 0.1, centres[:5]])
    rows = [(i, x.tolist()) for i, x in enumerate(at)]
    odd = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0]]
    rows += [(1000 + i, x) for i, x in enumerate(odd)]
    frame = spark.createDataFrame([(i, x, 0) for i, x in rows], "vec_id bigint, embedding array<double>, node int")
    found = {r.vec_id: r for r in embeddings.near_duplicates(frame, shards=2).collect()}
    units = at / np.linalg.norm(at, axis=1, keepdims=True)
    linked = units @ units.T >= embeddings.LINKED_FROM
    expected = linked.sum(axis=1) - 1
    assert sum(found[i].n_links for i in range(len(at))) >= 0.9 * expected.sum()
    assert all(found[i].n_links <= expected[i] for i in range(len(at)))
    label = np.arange(len(at))
    for _ in range(20):
        label = np.array([label[row].min() for row in linked])
    assert np.mean([found[i].component_id == label[i] for i in range(len(at))]) >= 0.9
    assert all((r.n_links, r.component_id, r.kept) == (0, i, True) for i, r in found.items() if i >= 1000)
    assert len(found) == len(rows)
    assert embeddings.near_duplicates(frame.limit(0)).count() == 0


def test_close_clusters_larger_than_a_beam_are_linked():
    draw = np.random.default_rng(3)
    first, second = np.eye(32)[0], np.eye(32)[0] * 0.93 + np.eye(32)[1] * (1 - 0.93 ** 2) ** 0.5
    close = np.repeat([first, second], 150, axis=0) + draw.normal(size=(300, 32)) * 0.005
    at = embeddings.unit(np.concatenate([draw.normal(size=(100, 32)), close]))
    world = embeddings.SmallWorld(at.astype(np.float32))
    nodes = at[world.order]
    expected = at @ nodes.T >= embeddings.LINKED_FROM
    found = np.zeros_like(expected)
    for query, inside, links in world.linked(at, nodes, world.groups(embeddings.LINKED_FROM), embeddings.LINKED_FROM):
        found[np.ix_(query, inside)] = links
    assert expected[100:250].sum() > 150 * 200
    assert (found == expected).all()


def test_graphs_stay_small_however_many_vectors(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "GRAPH_NUMBERS", 400)
    draw = np.random.default_rng(5)
    at = draw.normal(size=(600, 8))
    at[300:] = at[:300] + draw.normal(size=(300, 8)) * 0.01
    frame = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(at)], "vec_id bigint, embedding array<double>")
    distinct = frame.selectExpr("vec_id AS node", "embedding AS at", "size(embedding) AS width")
    sizes = [r["count"] for r in embeddings.deal(distinct, 2).groupBy("width", "shard").count().collect()]
    assert len(sizes) == 12 and max(sizes) < 100
    found = {r.vec_id: r.n_links for r in embeddings.near_duplicates(frame, shards=2).collect()}
    units = embeddings.unit(at)
    expected = (units @ units.T >= embeddings.LINKED_FROM).sum(axis=1) - 1
    assert np.mean([found[i] == expected[i] for i in range(len(at))]) > 0.97
