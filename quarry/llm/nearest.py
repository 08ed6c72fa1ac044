"""Approximate nearest neighbours by learned partitions.

A graph of nearest neighbours among a sample of vectors is cut into equal parts with few
links between them. A small classifier learns to tell a vector's part, and assigns every
vector to one. A query is sent to the parts that the classifier finds most likely for it,
and compared there with every vector, in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.text import stored
from quarry.sources.tables import load

SAMPLE = 6000  # vectors that the partitions are learnt from, at most
PARTS = 16
PROBES = 13  # parts that a query is sent to
LINKS = 10  # neighbours of each sampled vector in the graph
BLOCK_ROWS = 20_000  # vectors or queries compared in one piece


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def neighbour_graph(vectors: np.ndarray, links: int = LINKS) -> np.ndarray:
    """Row by row, the nearest other rows."""
    found = []
    for start in range(0, len(vectors), 1000):
        near = vectors[start : start + 1000] @ vectors.T
        near[np.arange(len(near)), start + np.arange(len(near))] = -np.inf
        found.append(np.argsort(-near, 1)[:, : min(links, len(vectors) - 1)])
    return np.concatenate(found)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Parts of equal size, most links lying within them.

    Starts from repeated halving along the widest direction. In each round, every vector
    asks for the part of most of its neighbours; those with most to gain choose first,
    and a full part turns the rest away to their next choice.
    """
    groups = [np.arange(len(vectors))]
    while len(groups) < parts:
        group = groups.pop(int(np.argmax([len(g) for g in groups])))
        centred = vectors[group] - vectors[group].mean(0)
        order = np.argsort(centred @ np.linalg.svd(centred, full_matrices=False)[2][0])
        groups += [group[order[: len(order) // 2]], group[order[len(order) // 2 :]]]
    part = np.zeros(len(vectors), int)
    for k, group in enumerate(groups):
        part[group] = k
    room_each = -(-len(vectors) // parts)
    for _ in range(rounds):
        votes = np.zeros((len(vectors), parts))
        for column in graph.T:
            votes[np.arange(len(vectors)), part[column]] += 1
            np.add.at(votes, (column, part), 1)
        votes[np.arange(len(vectors)), part] += 0.5
        ranked = np.argsort(-votes, 1)
        top = np.sort(votes, 1)[:, ::-1]
        room = np.full(parts, room_each)
        for row in np.argsort(top[:, 1] - top[:, 0], kind="stable"):
            choice = next(k for k in ranked[row] if room[k])
            part[row] = choice
            room[choice] -= 1
    return part


def classifier(vectors: np.ndarray, graph: np.ndarray, part: np.ndarray, parts: int, steps: int = 300) -> np.ndarray:
    """Weights of a softmax classifier that tells the parts of a vector's neighbours."""
    target = np.zeros((len(vectors), parts))
    for column in graph.T:
        target[np.arange(len(vectors)), part[column]] += 1
    target[np.arange(len(vectors)), part] += 1
    target /= target.sum(1, keepdims=True)
    inputs = np.hstack([vectors, np.ones((len(vectors), 1))])
    weights, speed = np.zeros((inputs.shape[1], parts)), 0.0
    for _ in range(steps):
        speed = 0.9 * speed - 5.0 * inputs.T @ (softmax(inputs @ weights) - target) / len(vectors)
        weights = weights + speed
    return weights


def softmax(scores: np.ndarray) -> np.ndarray:
    grown = np.exp(scores - scores.max(1, keepdims=True))
    return grown / grown.sum(1, keepdims=True)


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def routed(weights: np.ndarray, probes: int):
    """A task function: (id, vector, parts), with the likeliest parts first."""

    def route(batches):
        for batch in batches:
            vectors = unit(matrix(batch.column("vector")))
            scores = vectors @ weights[:-1] + weights[-1]
            likely = np.argsort(-scores, 1, kind="stable")[:, :probes]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(likely.tolist(), pa.list_(pa.int32()))], ["id", "vector", "parts"]
            )

    return route


def cosines(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Cosines of one vector with many, each summed in the same order."""
    return (vectors * query).sum(1) / (np.sqrt((vectors * vectors).sum(1)) * np.sqrt((query * query).sum()))


def best_in_block(most: int):
    """A function for cogrouped queries and candidates: each query's best candidates."""

    def best(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(queries) and len(candidates):
            ids = candidates["near_id"].to_numpy()
            vectors = matrix(candidates["near_vector"].combine_chunks())
            ready = unit(vectors)
            for query_id, query in zip(queries["id"].to_pylist(), matrix(queries["vector"].combine_chunks())):
                near = ready @ (query / np.sqrt((query * query).sum()))
                near[ids == query_id] = -np.inf
                kept = near > -np.inf
                if kept.sum() > most:  # rounding aside, none below the last can be among the best
                    kept &= near >= np.partition(near, -most)[-most] - 1e-9
                rows = np.flatnonzero(kept)
                score = cosines(query, vectors[rows])
                for k in np.lexsort((ids[rows], -score))[:most]:
                    out["query_id"].append(query_id)
                    out["vec_id"].append(int(ids[rows[k]]))
                    out["score"].append(float(score[k]))
        return pa.table(out, pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    return best


def nearest(vectors: DataFrame, is_query, most: int = 5, parts: int = PARTS, probes: int = PROBES) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``most`` nearest found for each query.

    ``vectors`` has (vec_id, embedding), ``is_query`` is a condition on vec_id. Nearness is
    the cosine; of equal ones, the smaller vec_id comes first. Vectors that are null, zero
    or hold null or non-finite components take no part, nor do rows without a vec_id. Of
    rows with the same vec_id, the one with the least vector counts.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = stored(
        vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
        .where("id is not null and vector is not null")
        .where(usable)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toPandas()["vector"]
    if len(sample) > 2 * parts:
        known = unit(np.stack(sample.tolist()).astype(np.float64))
        graph = neighbour_graph(known)
        weights = classifier(known, graph, balanced_parts(known, graph, parts), parts)
    else:
        weights, probes = np.zeros((len(sample.iloc[0]) + 1 if len(sample) else 1, 1)), 1
    placed = stored(rows.mapInArrow(routed(weights, probes), "id bigint, vector array<double>, parts array<int>"))
    candidates = placed.select("id", "vector", F.col("parts")[0].alias("part"))
    queries = placed.where(is_query(F.col("id"))).select("id", "vector", F.explode("parts").alias("part"))
    # Both sides of a part are cut into blocks of bounded size, and every block meets every other.
    sizes = candidates.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks")).join(
        queries.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("query_blocks")), "part"
    )
    sizes = F.broadcast(stored(sizes))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = queries.join(sizes, "part").select("id", "vector", "part", own("query_blocks").alias("q"), every("blocks").alias("c"))
    right = candidates.join(sizes, "part").select("id", "vector", "part", own("blocks").alias("c"), every("query_blocks").alias("q"))
    right = right.toDF(*(f"near_{x}" for x in right.columns))
    found = left.groupBy("part", "q", "c").cogroup(right.groupBy("near_part", "near_q", "near_c")).applyInArrow(
        best_in_block(most), "query_id bigint, vec_id bigint, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors found for every vector whose id is divisible by 50."""
    return nearest(load(spark, data_dir, "embeddings"), lambda vec_id: vec_id % 50 == 0)
