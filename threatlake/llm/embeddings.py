"""Near-duplicate embeddings, found with small-world graphs.

Distinct vectors are dealt to shards, more of them the more vectors there are. Each shard's vectors form a hierarchical navigable
small-world graph: every layer holds a random part of the one below, a node links to
close nodes that lie in different directions, and a search walks from the top layer down
towards its query with a beam of best nodes. Every vector searches every shard: the graphs,
whose size is bounded, are broadcast in turn, so vectors are searched where they lie and
neither they nor graphs are shuffled. Beams
are widened while an audit against brute force finds too few of the links, and a query
whose whole beam is linked is compared with the whole shard. Cosines are verified in
double precision.

A shard also knows which of its own vectors are linked. A search that meets one of such
a group compares the query with the whole group, and reports one link and a count, not
all pairs; the links' components are the answer.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlake.operators.graph import connected_components
from threatlake.session import ensure_checkpoint_dir
from threatlake.sources.storage import new_run_dir, write_table

#: Fewest shards for the vectors of one length.
SHARDS = 6
#: Numbers in the vectors of one graph, about; it has to fit into a task's memory and one cell.
GRAPH_NUMBERS = 4_000_000
LINKED_FROM = 0.9
NEIGHBOURS = 16
BEAM = 48
AUDITED = 200
RECALL = 0.97
BLOCK = 512
#: Queries compared with a whole graph at a time.
COMPARED = 64
#: More than single precision can be off by.
SLACK = 1e-5
#: Vectors that one task searches for in a shard, about.
TASK_QUERIES = 10_000


class SmallWorld:
    """Layers of links over unit vectors; layer 0 holds all of them."""

    def __init__(self, vectors: np.ndarray, seed: int = 1):
        self.vectors = vectors
        height = np.random.default_rng(seed).geometric(1 - 1 / NEIGHBOURS, len(vectors)) - 1
        self.order = np.argsort(-height, kind="stable")  # the highest first, so a prefix makes a layer
        self.vectors = vectors[self.order]
        self.sizes = [int((height >= layer).sum()) for layer in range(int(height.max()) + 1)]
        self.layers = [np.full((size, 2 * NEIGHBOURS), -1, np.int32) for size in self.sizes]
        for layer in range(len(self.layers)):
            self._build(layer)

    def _build(self, layer: int) -> None:
        links, size, done = self.layers[layer], self.sizes[layer], 1
        while done < size:
            new = np.arange(done, min(size, done + min(done, BLOCK)))
            near, _ = self._walk(self.vectors[new], np.zeros((len(new), 1), np.int64), links, BEAM)
            peers = np.argsort(-(self.vectors[new] @ self.vectors[new].T), axis=1)[:, :NEIGHBOURS] + done
            options = np.concatenate([near, np.where(peers == new[:, None], -1, peers)], axis=1)
            for node, row in zip(new.tolist(), options, strict=True):
                chosen = self._diverse(node, np.unique(row[row >= 0]), NEIGHBOURS)
                links[node, :len(chosen)] = chosen
            for node in new.tolist():
                for other in links[node][links[node] >= 0].tolist():
                    own = links[other]
                    if node in own:
                        continue
                    free = np.flatnonzero(own < 0)
                    if len(free):
                        own[free[0]] = node
                    else:
                        chosen = self._diverse(other, np.append(own, node), NEIGHBOURS + NEIGHBOURS // 2)
                        own[:] = -1
                        own[:len(chosen)] = chosen
            done += len(new)

    def _diverse(self, node: int, options: np.ndarray, most: int) -> np.ndarray:
        """The closest options, passing over those closer to a chosen one than to the node; then the rest."""
        likeness = self.vectors[options] @ self.vectors[node]
        order = np.argsort(-likeness)
        options, likeness = options[order], likeness[order]
        between = self.vectors[options] @ self.vectors[options].T
        chosen: list[int] = []
        for k in range(len(options)):
            if len(chosen) < most and (not chosen or between[k, chosen].max() < likeness[k]):
                chosen.append(k)
        spare = [k for k in range(len(options)) if k not in chosen][:max(0, most // 2 - len(chosen))]
        return options[chosen + spare]

    def _walk(self, queries: np.ndarray, entry: np.ndarray, links: np.ndarray, beam: int) -> tuple:
        """Best nodes and their likeness for each query, walking from its entry nodes."""
        nodes = np.full((len(queries), beam), -1, np.int64)
        likeness = np.full((len(queries), beam), -np.inf, np.float32)
        nodes[:, :entry.shape[1]] = entry[:, :beam]
        likeness[:, :entry.shape[1]] = np.einsum("qed,qd->qe", self.vectors[entry[:, :beam]], queries)
        open_ = nodes >= 0
        active = np.arange(len(queries))
        while len(active):
            best = np.where(open_[active], likeness[active], -np.inf).argmax(axis=1)
            going = open_[active, best]
            active, best = active[going], best[going]
            if not len(active):
                break
            open_[active, best] = False
            found = links[nodes[active, best]].astype(np.int64)
            known = (found[:, :, None] == nodes[active][:, None, :]).any(axis=2) | (found < 0)
            close = np.einsum("qmd,qd->qm", self.vectors[found], queries[active])
            close[known] = -np.inf
            every = np.concatenate([likeness[active], close], axis=1)
            keep = np.argpartition(-every, beam - 1, axis=1)[:, :beam]
            likeness[active] = np.take_along_axis(every, keep, 1)
            nodes[active] = np.take_along_axis(np.concatenate([nodes[active], np.where(known, -1, found)], 1), keep, 1)
            open_[active] = np.take_along_axis(np.concatenate([open_[active], ~known], 1), keep, 1)
        return nodes, likeness

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``order`` of the nearest nodes found, and their likeness."""
        entry = np.zeros((len(queries), 1), np.int64)
        for links in self.layers[:0:-1]:
            nodes, likeness = self._walk(queries, entry, links, 4)
            entry = np.take_along_axis(nodes, likeness.argmax(axis=1)[:, None], 1)
        return self._walk(queries, entry, self.layers[0], beam)

    def groups(self, threshold: float) -> np.ndarray:
        """For each node the smallest node that links between close nodes reach."""
        size = len(self.vectors)
        near = [self.search(self.vectors[k:k + BLOCK], BEAM) for k in range(0, size, BLOCK)]
        nodes, likeness = (np.concatenate(x) for x in zip(*near, strict=True))
        one, place = np.nonzero((likeness >= threshold + SLACK) & (nodes >= 0))
        other, label, before = nodes[one, place], np.arange(size), None
        while before is None or (label != before).any():
            before = label.copy()
            np.minimum.at(label, one, before[other])
            np.minimum.at(label, other, before[one])
            label = label[label]
        return label

    def _near(self, count: int, threshold: float) -> np.ndarray:
        """Places around vectors drawn from the graph, nearly all close enough to be linked with theirs."""
        draw = np.random.default_rng(2)
        chosen = self.vectors[draw.integers(len(self.vectors), size=count)]
        reach = draw.uniform(0, np.sqrt(max(0.0, 1 - threshold ** 2)), (count, 1))
        return unit(chosen + reach * unit(draw.normal(size=chosen.shape))).astype(np.float32)

    def linked(self, precise: np.ndarray, nodes: np.ndarray, group: np.ndarray, threshold: float) -> Iterator[tuple]:
        """(query numbers, members, links) for each group that queries have links into.

        ``precise`` and ``nodes`` are the queries and this graph's vectors in double precision.
        ``links`` is a table of flags, exact in double precision. Searches find the groups;
        a query is then compared with all members of the groups it met. A search whose whole
        beam is linked may have left out more, so such a query is compared with all vectors.
        Beams widen until searches from places near this graph's vectors find their links.
        """
        queries = precise.astype(np.float32)
        order = np.argsort(group, kind="stable")
        starts = np.unique(group[order], return_index=True)[1]
        members, grouped = np.split(order, starts[1:]), self.vectors[order]
        number = np.unique(group, return_inverse=True)[1]

        def compared(some: np.ndarray) -> np.ndarray:
            """The groups that queries are linked with, by comparing them with every vector."""
            hits = [np.zeros((2, 0), np.int64)]
            for k in range(0, len(some), COMPARED):
                best = np.maximum.reduceat(some[k:k + COMPARED] @ grouped.T, starts, axis=1)
                hits.append(np.stack(np.nonzero(best >= threshold - SLACK)) + [[k], [0]])
            return np.concatenate(hits, axis=1)

        def met(some: np.ndarray, beam: int) -> np.ndarray:
            nodes, likeness = self.search(some, beam)
            last = likeness.min(axis=1)
            open_ = (last >= threshold - SLACK) | (last == -np.inf)
            query, place = np.nonzero((likeness >= threshold - SLACK) & ~open_[:, None])
            rest = compared(some[open_])
            rest[0] = np.flatnonzero(open_)[rest[0]]
            return np.concatenate([np.unique(np.stack([query, number[nodes[query, place]]]), axis=1), rest], axis=1)

        sample, beam = self._near(AUDITED, threshold), min(BEAM, len(self.vectors))
        truth = compared(sample) * [[len(members)], [1]]
        while beam < len(self.vectors):
            found = met(sample, beam) * [[len(members)], [1]]
            if np.isin(truth.sum(axis=0), found.sum(axis=0)).sum() >= RECALL * truth.shape[1]:
                break
            beam = min(2 * beam, len(self.vectors))
        hits = [met(queries[k:k + BLOCK], beam) + [[k], [0]] for k in range(0, len(queries), BLOCK)]
        query, wanted = np.concatenate(hits, axis=1)
        order = np.argsort(wanted, kind="stable")
        cuts = np.flatnonzero(np.diff(wanted[order])) + 1
        for own in np.split(order, cuts) if len(order) else ():
            inside = members[wanted[own[0]]]
            exact = nodes[inside]
            for k in range(0, len(own), BLOCK):
                asked = query[own[k:k + BLOCK]]
                yield asked, inside, precise[asked] @ exact.T >= threshold


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def deal(distinct: DataFrame, fewest: int) -> DataFrame:
    """``distinct`` with ``shards``, how many there are for vectors of its ``width``, and its own ``shard``."""
    needed = F.ceil(F.count(F.lit(1)) * F.col("width") / F.lit(GRAPH_NUMBERS))
    sizes = distinct.groupBy("width").agg(F.greatest(F.lit(fewest), needed).cast("int").alias("shards"))
    return (distinct.join(F.broadcast(sizes), "width")  # one row for each length of vectors
            .withColumn("shard", F.pmod(F.xxhash64("node"), F.col("shards")).cast("int")))


def numbers(vectors: pa.ChunkedArray) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def near_duplicates(vectors: DataFrame, row_id: str = "vec_id", embedding: str = "embedding",
                    threshold: float = LINKED_FROM, shards: int = SHARDS) -> DataFrame:
    """``(row_id, n_links, component_id, kept)`` for each vector.

    Vectors with a cosine of at least ``threshold`` are linked. ``n_links`` counts the others
    linked directly, ``component_id`` is the smallest id reachable by links and ``kept`` is
    true where that is the vector's own. Vectors that are null, empty or zero or hold a null
    or non-finite number are linked with nothing, nor are vectors of different lengths.
    Ids are whole numbers. There are at least ``shards`` shards, and more where graphs would
    get too large. More shards make smaller graphs, and more searches.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    rows = vectors.select(F.col(row_id).cast("bigint").alias("id"), F.col(embedding).cast("array<double>").alias("at"))
    usable = (F.size("at") > 0) & F.forall("at", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) \
        & F.exists("at", lambda x: x != 0)
    usable = F.coalesce(usable, F.lit(False))
    distinct = (rows.where(usable).groupBy("at").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"))
                .withColumn("width", F.size("at")).checkpoint())
    dealt = deal(distinct, shards)
    asked = distinct.select("width", "node", "at").repartition(1 + distinct.count() // TASK_QUERIES, "node").checkpoint()

    def build(table: pa.Table) -> pa.Table:
        precise = unit(numbers(table["at"]))
        world = SmallWorld(precise.astype(np.float32))
        nodes, copies = (table[c].to_numpy()[world.order] for c in ("node", "copies"))
        kept = pickle.dumps((world, precise[world.order], world.groups(threshold), nodes, copies))
        return pa.table({"width": table["width"][:1], "shard": table["shard"][:1], "graph": pa.array([kept], pa.binary())})

    def search(graph: Broadcast, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if batch.num_rows]
        if not batches:
            return
        vectors = pa.Table.from_batches(batches)
        world, precise, group, nodes, copies = pickle.loads(graph.value)
        ids = vectors["node"].to_numpy()
        for query, inside, links in world.linked(unit(numbers(vectors["at"])), precise, group, threshold):
            links = links & (ids[query][:, None] != nodes[inside])
            count = links @ copies[inside]
            some = count > 0
            yield pa.RecordBatch.from_arrays([ids[query][some], np.full(some.sum(), nodes[inside].min()), count[some]],
                                             ["node", "other", "links"])

    links = "node bigint, other bigint, links bigint"
    graphs = dealt.drop("shards").groupBy("width", "shard").applyInArrow(build, "width int, shard int, graph binary").checkpoint()
    path = write_table(spark.createDataFrame([], links), new_run_dir(spark, "embeddings"), "links")
    for shard in graphs.select("width", "shard").collect():
        graph = spark.sparkContext.broadcast(graphs.where(
            (F.col("width") == shard.width) & (F.col("shard") == shard.shard)).first().graph)
        (asked.where(F.col("width") == shard.width).drop("width").mapInArrow(partial(search, graph), links)
         .write.mode("append").parquet(path))
        graph.destroy()
    found = spark.read.parquet(path)
    groups = connected_components(found, "node", "other")
    answers = (distinct.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
               .join(groups, "node", "left")
               .select("at", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "node").alias("component_id")))
    linked = rows.where(usable).join(answers, "at").select("id", "n_links", "component_id")
    alone = rows.where(~usable).select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(
        F.col("id").alias(row_id), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
