"""Near-duplicate documents by a forest of sorted MinHash signatures.

Texts that differ are reduced to signatures. Each tree of the forest sorts all of them by
its own part of the signature, so texts that share many smallest hashes stand together.
In every sorted run, a region ends where neighbours share less than the least prefix; a
region with many texts is cut at longer prefixes until it is small. Within a region, each
text's most similar others and a spanning tree become candidates. They are confirmed on
the full sets of word shingles, and confirmed links are joined into groups.

Exact copies are one text from the start, so a group of any size costs one signature.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import NOT_SPACE, WordHasher, shingles, slices, stored
from quarry.sources.tables import broadcast_if_small, load

TREES = 16
DEPTH = 6  # hashes by which a tree sorts
LEAST_PREFIX = 2  # hashes that candidates share at least
REGION = 64  # texts compared with each other; a larger region is cut at a longer prefix
NEAREST = 3
SKETCH = TREES * DEPTH  # one byte of every hash, for estimates


def signed(width: int):
    """A task function: rows' numbers of distinct shingles and signatures."""

    def sign(batches):
        hasher = WordHasher(NOT_SPACE)
        count = TREES * DEPTH
        random = np.random.default_rng(29)
        factors = random.integers(0, 1 << 32, count, dtype=np.uint32) | np.uint32(1)
        masks = random.integers(0, 1 << 32, count, dtype=np.uint32)
        for batch in batches:
            for first, rows in slices(batch.column("text"), 1 << 20):
                part = batch.slice(first, rows)
                value, bounds = shingles(hasher.words(part.column("text")), width)
                sets = [len(np.unique(value[a:b])) for a, b in zip(bounds, bounds[1:])]
                filled = np.flatnonzero(np.diff(bounds))
                least = np.zeros((rows, count), np.uint32)
                short = (value >> np.uint64(32)).astype(np.uint32)
                for k in range(count if len(filled) else 0):
                    hashed = (short ^ masks[k]) * factors[k]
                    hashed ^= hashed >> np.uint32(15)
                    least[filled, k] = np.minimum.reduceat(hashed * factors[k], bounds[:-1][filled])
                marks = [x.tobytes() if n else None for x, n in zip(least.astype(">u4"), sets)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_key"), pa.array(sets, pa.int64()), pa.array(marks, pa.binary())],
                    ["doc_id", "text_key", "n_shingles", "signature"],
                )

    return sign


def prefix_lengths(keys: np.ndarray) -> np.ndarray:
    """How many leading hashes each row of sorted keys shares with the row before."""
    same = keys[1:] == keys[:-1]
    return np.concatenate([[0], np.where(same.all(1), keys.shape[1], same.argmin(1))])


def regions(shared: np.ndarray, start: int, end: int, depth: int):
    """Cut rows start to end, which share ``depth`` hashes, until each region is small."""
    if end - start < 2:
        return
    if end - start <= REGION:
        yield np.arange(start, end)
    elif depth < DEPTH:
        cuts = [start, *(np.flatnonzero(shared[start + 1 : end] <= depth) + start + 1).tolist(), end]
        for a, b in zip(cuts, cuts[1:]):
            yield from regions(shared, a, b, depth + 1)
        # The parts stay connected through the first text of each.
        heads = np.array(cuts[:-1])
        for a in range(0, len(heads) - 1, REGION - 1):
            yield np.concatenate([heads[:1], heads[max(a, 1) : a + REGION]])
    else:  # equal in all hashes of this tree: groups that share their first text
        for a in range(start + 1, end, REGION - 1):
            yield np.concatenate([[start], np.arange(a, min(end, a + REGION - 1))])


def likely_pairs(sketches: np.ndarray, least: float):
    """Pairs of a region's rows, as (i, j, similarity): nearest others and a spanning tree."""
    if len(sketches) == 2:
        similar = float((sketches[0] == sketches[1]).mean())
        return [(0, 1, similar)] if similar >= least else []
    similar = (sketches[:, None] == sketches[None]).mean(2)
    np.fill_diagonal(similar, -1)
    pairs = set()
    for j in np.argsort(-similar, 1)[:, :NEAREST].T:
        pairs.update((min(i, k), max(i, k)) for i, k in enumerate(j.tolist()))
    inside, best, source = np.zeros(len(similar), bool), similar[0].copy(), np.zeros(len(similar), int)
    inside[0] = True
    for _ in range(len(similar) - 1):
        nearest = int(np.where(inside, -2, best).argmax())
        pairs.add((min(nearest, int(source[nearest])), max(nearest, int(source[nearest]))))
        inside[nearest] = True
        closer = similar[nearest] > best
        best, source = np.where(closer, similar[nearest], best), np.where(closer, nearest, source)
    return [(i, k, float(similar[i, k])) for i, k in pairs if similar[i, k] >= least]


def neighbours(least: float):
    """A task function: candidate pairs among texts sorted by (tree, key)."""

    def find(batches):
        table = pa.Table.from_batches(batches)
        if not len(table):
            return
        table = table.combine_chunks()
        trees = table["tree"].to_numpy()
        ids = table["doc_id"].to_numpy()
        keys = np.frombuffer(b"".join(table["key"].to_pylist()), ">u4").reshape(-1, DEPTH)
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH)
        shared = prefix_lengths(keys)
        shared[np.flatnonzero(np.diff(trees)) + 1] = 0
        cuts = np.append(np.flatnonzero(shared < LEAST_PREFIX), len(ids))
        a, b = [], []
        for k in np.flatnonzero(np.diff(cuts) > 1).tolist():
            for rows in regions(shared, int(cuts[k]), int(cuts[k + 1]), LEAST_PREFIX):
                for i, j, _ in likely_pairs(sketches[rows], least):
                    a.append(ids[rows[i]])
                    b.append(ids[rows[j]])
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], 1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return find


def confirmed(width: int, least: float):
    """A task function: pairs of texts whose shingle sets are similar enough."""

    def confirm(batches):
        hasher = WordHasher(NOT_SPACE)
        percent = round(100 * least)
        for batch in batches:
            for first, rows in slices(batch.column("text_a"), 1 << 20):
                part = batch.slice(first, rows)
                sets = []
                for name in ("text_a", "text_b"):
                    value, bounds = shingles(hasher.words(part.column(name)), width)
                    sets.append([np.unique(value[a:b]) for a, b in zip(bounds, bounds[1:])])
                linked = []
                for one, other in zip(*sets):
                    both = len(np.intersect1d(one, other, assume_unique=True))
                    linked.append(100 * both >= percent * (len(one) + len(other) - both))
                yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return confirm


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for the nodes of (a, b) links; a component's name is its least node.

    Every round links all neighbours of a node to its least neighbour, first those above
    it, then those below. That shortens paths by half or more, so rounds grow with the
    logarithm of the longest path. A node's links are only ever joined or pre-aggregated.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        above = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        above = above.where("u > v").distinct()
        lowest = above.groupBy("u").agg(F.min("v").alias("low"))
        below = above.join(lowest, "u").select(F.explode(F.array(F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v"))))).select("col.*")
        edges = stored(below.where("u > v").distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = now


def near_duplicates(docs: DataFrame, width: int = 5, least: float = 0.8) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    Texts are linked if their sets of ``width``-word shingles have a Jaccard similarity of
    ``least`` or more; a text of fewer words is one shingle. ``component_id`` is the least
    doc_id that links lead to, and ``kept`` marks it. Null and empty texts are linked with
    nothing. Rows that share a doc_id are in one group. A row without a doc_id is in none:
    it has no ``component_id`` and is kept.
    """
    keyed = docs.select("doc_id", "text", F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("text_key"))
    rows = stored(keyed.mapInArrow(signed(width), "doc_id bigint, text_key binary, n_shingles bigint, signature binary"))
    named = rows.where("n_shingles > 0 and doc_id is not null")
    texts = stored(named.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")))
    pairs = stored(candidates(texts, least - 0.2))
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    wanted = texts.join(nodes, "doc_id").select("doc_id", "text_key")
    compared = keyed.join(broadcast_if_small(wanted), ["doc_id", "text_key"]).select("doc_id", "text")
    one, other = (compared.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    links = pairs.join(one, "a").join(other, "b").mapInArrow(confirmed(width, least), "a bigint, b bigint")
    # Copies hang on the first of their text, as do rows that share an id.
    copies = named.join(texts.select("text_key", F.col("doc_id").alias("first")), "text_key")
    copies = copies.where("doc_id > first").select(F.col("doc_id").alias("b"), F.col("first").alias("a"))
    groups = connected(links.unionByName(copies))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        rows.select("doc_id", "n_shingles")
        .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def one_of_each_group(docs: DataFrame, width: int = 5, least: float = 0.8) -> DataFrame:
    """``docs`` without near copies: of each group, the document with the least doc_id stays.

    Of several rows with that doc_id one stays. Rows without a doc_id all stay.
    """
    groups = near_duplicates(docs, width, least).where("doc_id is not null")
    gone = groups.where("not kept").select("doc_id").distinct()
    repeated = groups.where("kept").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id")
    named = broadcast_if_small(gone.withColumn("_repeated", F.lit(False)).unionByName(repeated.withColumn("_repeated", F.lit(True))))
    marked = docs.join(named, "doc_id", "left").select(*(F.col(f"`{c}`") for c in docs.columns), "_repeated")
    single = (
        marked.where("_repeated")
        .select("doc_id", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"))
        .groupBy("doc_id")
        .agg(F.first("_row").alias("_row"))
    )
    return marked.where("_repeated is null").drop("_repeated").unionByName(single.select("_row.*"))


def candidates(texts: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of distinct texts that stand close in some tree of the forest."""
    size = 4 * DEPTH
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    last_bytes = F.concat(*(F.substring("signature", 4 * k + 4, 1) for k in range(SKETCH)))
    trees = texts.select("doc_id", "signature", last_bytes.alias("sketch"), tree).select(
        "tree", F.expr(f"substring(signature, tree * {size} + 1, {size})").alias("key"), "doc_id", "sketch"
    )
    ordered = trees.repartitionByRange("tree", "key", "doc_id").sortWithinPartitions("tree", "key", "doc_id")
    return ordered.mapInArrow(neighbours(least), "a bigint, b bigint").distinct()


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by their four-word shingles."""
    return near_duplicates(load(spark, data_dir, "documents"), width=4)
