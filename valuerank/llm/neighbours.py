"""Approximate nearest neighbours by cosine, over a graph made by NN-descent.

Equal vectors become one node, so copies cost nothing. Nodes are first compared
inside small blocks that random hyperplanes put together. The graph then
improves by the rule that a neighbour's neighbour is likely a neighbour: every
node introduces its neighbours to one another, in rounds of joins. The vectors of
queries are nodes too, so each query has a place in the graph. It walks on from
there and from some common nodes greedily: it looks at the neighbours of the best
nodes it knows until these are all looked at. A few links to less near nodes lead
out of tight groups, whose nearest neighbours are all members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuerank.llm.near_duplicates import groups_of
from valuerank.session import ensure_checkpoint_dir

#: Neighbours of a node in the graph.
DEGREE = 24
#: Divisions into blocks, rows in a block, and rounds of introductions.
DIVISIONS, BLOCK_ROWS, ROUNDS = 8, 1024, 4
#: Nodes that a query keeps in view, nodes whose neighbours it sees in a step, and steps at most.
VIEW, LOOKS, STEPS = 256, 64, 8
#: Nodes that every query is compared with, besides its own, to find where to begin.
ENTRIES = 1024
#: Places, by nearness in a block, of the nodes that a node keeps a link to; one for each division.
LINKS = [32, 48, 64, 96, 128, 192, 256, 384]
EDGES = "node long, near long, likeness double"


def _distinct_vectors(batches: Iterator[pa.RecordBatch], copies: int) -> Iterator[pa.RecordBatch]:
    """Usable vectors and their smallest ids, once for each batch."""
    for batch in batches:
        ids: dict[bytes, list[int]] = {}
        for vec_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
            if value.is_valid and vec_id is not None and not value.values.null_count:
                vector = value.values.to_numpy().astype(np.float64) + 0.0
                if np.isfinite(vector).all() and vector.any():
                    ids.setdefault(vector.tobytes(), []).append(vec_id)
        yield pa.RecordBatch.from_arrays(
            [pa.array([np.frombuffer(v) for v in ids], pa.list_(pa.float64())), pa.array([sorted(i)[:copies] for i in ids.values()], pa.list_(pa.int64()))],
            ["vector", "ids"])


def _unit(column: pa.Array) -> np.ndarray:
    rows = np.stack(column.to_numpy(zero_copy_only=False)).astype(np.float32)
    return rows / np.linalg.norm(rows.astype(np.float64), axis=1, keepdims=True).astype(np.float32)


def _introduce(degree: int):
    """Compare the members of each group; report each member's best that beat its ``worst`` neighbour."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[np.ndarray, ...]] = []

        def flush() -> pa.RecordBatch:
            columns = [np.concatenate([f[i] for f in found]) if found else [] for i in range(3)]
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                               pa.array(columns[2], pa.float64())], ["node", "near", "likeness"])

        for rows in groups_of(batches, 2):
            if rows.num_rows < 2:
                continue
            node, worst = rows.column("node").to_numpy(), rows.column("worst").to_numpy()
            unit = _unit(rows.column("vector").combine_chunks())
            likeness = unit @ unit.T
            np.fill_diagonal(likeness, -2)
            size = min(degree, len(node) - 1)
            best = np.argpartition(-likeness, size - 1, axis=1)[:, :size]
            values = np.take_along_axis(likeness, best, axis=1)
            row, column = np.nonzero(values > worst[:, None])
            found.append((node[row], node[best[row, column]], values[row, column].astype(np.float64)))
            if len(found) > 500:
                yield flush()
        yield flush()

    return compare


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One less near node of its block for each node, at the division's place in ``LINKS``."""
    for rows in groups_of(batches, 2):
        place = min(LINKS[rows.column("cell")[0].as_py() % DIVISIONS], rows.num_rows - 1)
        if place:
            node, unit = rows.column("node").to_numpy(), _unit(rows.column("vector").combine_chunks())
            far = np.argpartition(-(unit @ unit.T), place, axis=1)[:, place]
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(node[far])], ["node", "near"])


def _best(edges: DataFrame, key: str, value: str, size: int, tie: str) -> DataFrame:
    order = Window.partitionBy(key).orderBy(F.desc(value), tie)
    return edges.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size).drop("place")


def build_graph(nodes: DataFrame, degree: int = DEGREE) -> tuple[DataFrame, DataFrame]:
    """About ``degree`` of the nearest nodes of each of ``nodes`` (node, vector), and links to less near ones.

    The first has (node, near, likeness), the second (node, near).
    """
    size = nodes.count()
    bits = max(0, int(np.ceil(np.log2(max(1, size) / (BLOCK_ROWS / 2)))))

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            unit = _unit(batch.column(1))
            for division in range(DIVISIONS):
                planes = np.random.default_rng(division).standard_normal((unit.shape[1], max(1, bits)))
                side = (unit @ planes > 0) @ (1 << np.arange(max(1, bits))) if bits else np.zeros(len(unit), int)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(side * DIVISIONS + division, pa.int64())], ["node", "cell"])

    cells = nodes.mapInArrow(divide, "node long, cell long").checkpoint()
    sizes = cells.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    dealt = (cells.join(sizes, "cell").join(nodes, "node")
             .select("cell", F.pmod(F.xxhash64("node", "cell"), "blocks").alias("block"), "node", "vector", F.lit(-2.0).alias("worst")))
    compare = lambda members, keys, most: (members.repartition(*keys).sortWithinPartitions(*keys)
                                           .mapInArrow(_introduce(most), EDGES))
    links = (dealt.repartition("cell", "block").sortWithinPartitions("cell", "block")
             .mapInArrow(_link, "node long, near long").where("node <> near").checkpoint())
    edges = _best(compare(dealt, ["cell", "block"], degree).dropDuplicates(["node", "near"]), "node", "likeness", degree, "near").checkpoint()
    for _ in range(ROUNDS):
        worst = edges.groupBy("node").agg(F.when(F.count("*") >= degree, F.min("likeness")).otherwise(F.lit(-2.0)).alias("worst"))
        around = edges.select(F.col("near").alias("centre"), "node", "likeness").unionByName(
            edges.select(F.col("node").alias("centre"), F.col("near").alias("node"), "likeness")).dropDuplicates(["centre", "node"])
        members = (_best(around, "centre", "likeness", 2 * degree, "node").join(worst, "node").join(nodes, "node")
                   .select("centre", F.lit(0).alias("part"), "node", "vector", "worst"))
        met = compare(members, ["centre", "part"], degree // 2)
        edges = _best(edges.unionByName(met).dropDuplicates(["node", "near"]), "node", "likeness", degree, "near").checkpoint()
    return edges, links


def _dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): about the ``k`` nearest of ``vectors`` for each of ``queries``.

    Both have a unique ``vec_id`` and an ``embedding`` of one length; other
    columns are ignored. A vector that is null, zero or holds a null or
    non-finite number takes no part, and a query never finds its own id. Score is
    the cosine of the given vectors in double precision; ties go to the smaller
    id. Where fewer than ``k`` other vectors exist, all are returned.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    usable = lambda df, copies: df.select("vec_id", "embedding").mapInArrow(
        lambda batches: _distinct_vectors(batches, copies), "vector array<double>, ids array<long>")
    places = usable(queries, 1).select("vector", F.array().cast("array<long>").alias("ids"))
    nodes = (usable(vectors, k + 1).unionByName(places).groupBy("vector").agg(F.flatten(F.collect_list("ids")).alias("ids"))
             .select(F.coalesce(F.array_min("ids"), F.xxhash64("vector")).alias("node"), "vector", F.sqrt(_dot("vector", "vector")).alias("norm"),
                     F.slice(F.array_sort("ids"), 1, k + 1).alias("ids")).checkpoint())
    asked = (usable(queries, 1 << 30).join(nodes.select("node", "vector"), "vector")
             .select(F.explode("ids").alias("query_id"), F.col("node").alias("own"), F.col("vector").alias("wanted"))
             .withColumn("length", F.sqrt(_dot("wanted", "wanted"))).checkpoint())
    edges, links = build_graph(nodes.select("node", "vector"))
    around = _best(edges.select("node", "near", "likeness").unionByName(
        edges.select(F.col("near").alias("node"), F.col("node").alias("near"), "likeness")).dropDuplicates(["node", "near"]),
        "node", "likeness", 2 * DEGREE, "near").select("node", "near").unionByName(links).distinct().checkpoint()

    def measure(pairs: DataFrame) -> DataFrame:
        return (pairs.join(nodes.select("node", "vector", "norm"), "node").join(asked.drop("own"), "query_id")
                .select("query_id", "node", (_dot("wanted", "vector") / (F.col("length") * F.col("norm"))).alias("score"), F.lit(False).alias("seen")))

    entries = nodes.select("node").orderBy(F.xxhash64("node")).limit(ENTRIES)
    begin = asked.select("query_id").join(F.broadcast(entries)).unionByName(
        asked.select("query_id", F.col("own").alias("node")).join(F.broadcast(entries), "node", "left_anti"))
    view = _best(measure(begin), "query_id", "score", VIEW, "node").checkpoint()
    for _ in range(STEPS):
        looks = _best(view.where("NOT seen"), "query_id", "score", LOOKS, "node").select("query_id", "node").checkpoint()
        if looks.isEmpty():
            break
        new = (looks.join(around, "node").select("query_id", F.col("near").alias("node")).distinct()
               .join(view.select("query_id", "node"), ["query_id", "node"], "left_anti"))
        known = view.join(looks.withColumn("now", F.lit(True)), ["query_id", "node"], "left").select(
            "query_id", "node", "score", (F.col("seen") | F.coalesce("now", F.lit(False))).alias("seen"))
        view = _best(known.unionByName(measure(new)), "query_id", "score", VIEW, "node").checkpoint()
    found = (view.join(nodes.select("node", "ids"), "node").select("query_id", F.explode("ids").alias("vec_id"), "score")
             .where("query_id <> vec_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest of ``embeddings`` for each of its vectors whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
