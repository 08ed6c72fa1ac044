"""Route-graph operators: request parsing, edges, vertices, adjacency and hop distances.

A route request carries a graph as text, ``Src->Dst,Src->Dst,...``. Its shape (edges,
vertices, neighbours) becomes rows keyed by request. For distances a graph stays in one
row, as it came, and is searched from blocks of its vertices: each block is a row of its
own, so one graph's searches and their output are spread over tasks, whatever its size,
and no search needs a round of jobs for each hop.
"""

from __future__ import annotations

import heapq
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.json_values import string_member, unwrap_json_string
from quarry.sources.tables import broadcast_if_small

# The searches below are shipped with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEY = "request_id"
BLOCK = 256  # vertices of one graph from which a task searches at a time
ASKED_PAIRS = 1000  # pairs asked of one graph that are answered at a time, about
BATCH_ROWS = 100_000


# --- requests ------------------------------------------------------------------------


def parse_requests(requests: DataFrame) -> DataFrame:
    """(request_id, received_at, graph): one row per distinct request id.

    A body that is a JSON string is decoded and parsed once more. ``graph`` is the
    member named exactly 'graph' when it is a JSON string, taken as is; otherwise null.
    """
    distinct = requests.dropDuplicates([KEY])
    body = unwrap_json_string(F.col("body"))
    return distinct.select(
        KEY, "received_at", string_member(body, "graph").alias("graph")
    )


def validate_requests(parsed: DataFrame) -> DataFrame:
    """Add status ('ok', 'no_graph', 'bad_edge') and edges (piece count when 'ok').

    The graph is split on every comma, keeping empty pieces; each piece must contain
    '->' exactly once, counted left to right without overlap. Nothing is trimmed.
    """
    pieces = F.split(F.col("graph"), ",", -1)
    all_single = F.forall(pieces, lambda p: _arrow_count(p) == 1)
    status = (
        F.when(F.col("graph").isNull(), F.lit("no_graph"))
        .when(all_single, F.lit("ok"))
        .otherwise(F.lit("bad_edge"))
    )
    return parsed.withColumn("status", status).withColumn(
        "edges", F.when(F.col("status") == "ok", F.size(pieces).cast("bigint"))
    )


def _arrow_count(piece):
    """Occurrences of '->' in ``piece``, matched left to right without overlap."""
    return (F.length(piece) - F.length(F.replace(piece, F.lit("->"), F.lit("")))) / 2


def graph_edges(valid: DataFrame) -> DataFrame:
    """(request_id, edge_pos, src, dst) for every 'ok' request, in piece order."""
    ok = valid.where(F.col("status") == "ok")
    exploded = ok.select(KEY, F.posexplode(F.split("graph", ",", -1)).alias("edge_pos", "piece"))
    return exploded.select(
        KEY,
        F.col("edge_pos").cast("int"),
        F.substring_index("piece", "->", 1).alias("src"),
        F.substring_index("piece", "->", -1).alias("dst"),
    )


def graph_adjacency(edges: DataFrame) -> DataFrame:
    """(request_id, src, neighbors): out-neighbours in edge order, repeats kept.

    Each list holds one vertex's out-edges; it is sorted by edge position after the
    shuffle by (request_id, src), so no ordering of the input is assumed.
    """
    grouped = edges.groupBy(KEY, "src").agg(
        F.sort_array(F.collect_list(F.struct("edge_pos", "dst"))).alias("_e")
    )
    return grouped.select(KEY, "src", F.col("_e.dst").alias("neighbors"))


# --- traversal ----------------------------------------------------------------------


def whole_graphs(valid: DataFrame) -> DataFrame:
    """(request_id, src, dst, vertices): every 'ok' graph in one row, edges in piece order.

    A graph came as the text of one request, so it fits in a row.
    """
    pieces = F.split("graph", ",", -1)
    end = lambda side: F.transform(pieces, lambda piece: F.substring_index(piece, "->", side))
    graphs = valid.where(F.col("status") == "ok").select(KEY, end(1).alias("src"), end(-1).alias("dst"))
    return graphs.withColumn("vertices", F.array_sort(F.array_distinct(F.concat("src", "dst"))))


def following(vertices: list, src: list, dst: list) -> list[list[int]]:
    """For each vertex, by its place among ``vertices``, where its edges lead, in edge order."""
    places = {name: k for k, name in enumerate(vertices)}
    out = [[] for _ in vertices]
    for a, b in zip(src, dst):
        out[places[a]].append(places[b])
    return out


def shortest(graph: list[list[int]], start: int) -> list[int]:
    """Fewest edges from ``start`` to every vertex, -1 where none lead."""
    hops = [-1] * len(graph)
    hops[start], queue = 0, [start]
    for v in queue:
        for w in graph[v]:
            if hops[w] < 0:
                hops[w] = hops[v] + 1
                queue.append(w)
    return hops


def newest_first(graph: list[list[int]], start: int) -> list[int]:
    """Depths at which a search meets the vertices if it goes on from the one met last.

    With several routes to a vertex this can exceed the fewest edges.
    """
    hops = [-1] * len(graph)
    hops[start], stack = 0, [start]
    while stack:
        v = stack.pop()
        for w in graph[v]:
            if hops[w] < 0:
                hops[w] = hops[v] + 1
                stack.append(w)
    return hops


def from_every_vertex(graphs: DataFrame, search, columns: str) -> DataFrame:
    """(request_id, source, destination, columns...): what a search finds from each vertex.

    ``search`` takes a graph's row and returns a function of a source's place. That gives
    the destinations' places and, for each of the integer ``columns``, their values.
    """
    names = [KEY, "source", "destination", *columns.split()]

    def output(key, vertices, found):
        sources = np.repeat([start for start, *_ in found], [len(to) for _, to, *_ in found])
        to, *values = (np.concatenate(x).astype(np.int64) for x in list(zip(*found))[1:])
        arrays = [pa.array(np.full(len(to), key)), vertices.take(pa.array(sources)), vertices.take(pa.array(to))]
        return pa.RecordBatch.from_arrays(arrays + [pa.array(x) for x in values], names)

    def run(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k].as_py() for name in batch.schema.names}
                vertices, find = pa.array(row["vertices"], pa.string()), search(row)
                found, size = [], 0
                for start in range(row["block"] * BLOCK, min((row["block"] + 1) * BLOCK, len(vertices))):
                    found.append((start, *find(start)))
                    size += len(found[-1][1])
                    if size >= BATCH_ROWS:
                        yield output(row[KEY], vertices, found)
                        found, size = [], 0
                if size:
                    yield output(row[KEY], vertices, found)

    blocks = F.sequence(F.lit(0), F.floor((F.size("vertices") - 1) / BLOCK).cast("int"))
    schema = f"{KEY} bigint, source string, destination string, " + ", ".join(f"{c} bigint" for c in columns.split())
    return spread_searches(graphs.withColumn("block", F.explode(blocks))).mapInArrow(run, schema)


def spread_searches(blocks: DataFrame) -> DataFrame:
    """Deal blocks over the shuffle partitions; searches cost far more than their few bytes tell."""
    spark = blocks.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return blocks.repartition(n, KEY, "block")


def all_pair_distances(graphs: DataFrame, order=shortest) -> DataFrame:
    """(request_id, source, destination, distance) of every ordered pair, -1 when unreachable."""

    def search(row):
        graph = following(row["vertices"], row["src"], row["dst"])
        everywhere = np.arange(len(graph))
        return lambda start: (everywhere, order(graph, start))

    return from_every_vertex(graphs, search, "distance")


def reachable_pairs(graphs: DataFrame) -> DataFrame:
    """Distances of the connected ordered pairs only, self pairs included."""

    def search(row):
        graph = following(row["vertices"], row["src"], row["dst"])

        def find(start):
            hops = np.array(shortest(graph, start))
            to = np.flatnonzero(hops >= 0)
            return to, hops[to]

        return find

    return from_every_vertex(graphs, search, "distance")


def search_differences(graphs: DataFrame) -> DataFrame:
    """(request_id, source, destination, shortest, reported) where the two searches differ."""

    def search(row):
        graph = following(row["vertices"], row["src"], row["dst"])

        def find(start):
            fewest, met = np.array(shortest(graph, start)), np.array(newest_first(graph, start))
            to = np.flatnonzero(fewest != met)
            return to, fewest[to], met[to]

        return find

    return from_every_vertex(graphs, search, "shortest reported")


def changed_distances(graphs: DataFrame) -> DataFrame:
    """(request_id, source, destination, old_distance, new_distance) of pairs that changed.

    Rows hold a graph (src, dst), the one before it (old_src, old_dst) and the ``vertices``
    of both. A distance is null where that graph lacks the pair, and -1 if it is unreachable.
    """
    lacking = -2

    def search(row):
        graphs = [following(row["vertices"], row[f"{x}src"], row[f"{x}dst"]) for x in ("old_", "")]
        names = ({*row[f"{x}src"], *row[f"{x}dst"]} for x in ("old_", ""))
        held = [np.array([vertex in own for vertex in row["vertices"]]) for own in names]

        def find(start):
            old, new = (
                np.where(own & own[start], shortest(graph, start), lacking) for graph, own in zip(graphs, held)
            )
            to = np.flatnonzero(old != new)
            return to, old[to], new[to]

        return find

    changed = from_every_vertex(graphs, search, "old_distance new_distance")
    return changed.replace(lacking, None, ["old_distance", "new_distance"])


def lost_by_closing(graph: list[set[int]], entries: list[list[int]], hops: list[int], ways: list[int], v: int) -> dict:
    """New distances, None where no route is left, after closing the one shortest way to ``v``.

    ``hops`` are the distances from some start, and ``ways`` the number of places before each
    vertex on shortest routes. Only vertices all of whose shortest routes lead through ``v`` get
    further away, so only they are searched again, from the edges that enter them from outside.
    """
    left, lost = {}, [v]
    for x in lost:
        for w in graph[x]:
            if hops[w] == hops[x] + 1:
                left[w] = left.get(w, ways[w]) - 1
                if not left[w]:
                    lost.append(w)
    found = dict.fromkeys(lost)
    # The closed edge itself would give v its old distance.
    queue = [
        (hops[p] + 1, x) for x in lost for p in entries[x] if p not in found and hops[p] >= 0 and (x != v or hops[p] + 1 > hops[v])
    ]
    heapq.heapify(queue)
    while queue:
        distance, x = heapq.heappop(queue)
        if found[x] is None:
            found[x] = distance
            for w in graph[x]:
                if w in found and found[w] is None:
                    heapq.heappush(queue, (distance + 1, w))
    return found


def closure_effects(graphs: DataFrame) -> DataFrame:
    """(request_id, source, destination, cut_off, longer, extra_hops): what closing each edge would do.

    One row per distinct edge. ``cut_off`` counts the ordered pairs of vertices that lose their
    connection, ``longer`` those that keep a longer one, by ``extra_hops`` in total. A graph is
    searched once from every vertex for each block of edges, not once for every edge.
    """

    def search(row):
        graph = [set(out) for out in following(row["vertices"], row["src"], row["dst"])]
        entries = [[] for _ in graph]
        for u, out in enumerate(graph):
            for w in out:
                entries[w].append(u)
        own = range(row["block"] * BLOCK, min((row["block"] + 1) * BLOCK, len(graph)))
        effects = {u: {w: [0, 0, 0] for w in sorted(graph[u])} for u in own}
        for start in range(len(graph)):
            hops = shortest(graph, start)
            before = [[p for p in entries[v] if 0 <= hops[p] == hops[v] - 1] for v in range(len(graph))]
            ways = [len(places) for places in before]
            for v, places in enumerate(before):
                if len(places) == 1 and places[0] in effects:
                    effect = effects[places[0]][v]
                    for x, distance in lost_by_closing(graph, entries, hops, ways, v).items():
                        if distance is None:
                            effect[0] += 1
                        else:
                            effect[1] += 1
                            effect[2] += distance - hops[x]
        return lambda u: (list(effects[u]), *(np.array([e[k] for e in effects[u].values()], np.int64) for k in range(3)))

    return from_every_vertex(graphs, search, "cut_off longer extra_hops")


def reach_counts(graphs: DataFrame) -> DataFrame:
    """(request_id, reachable_pairs, max_distance) of every graph, without listing its pairs.

    Pairs are ordered and of different vertices; a graph without any has 0 and 0.
    """

    def search(row):
        graph = following(row["vertices"], row["src"], row["dst"])

        def find(start):
            hops = np.array(shortest(graph, start))
            return [start], [np.count_nonzero(hops > 0)], [hops.max()]

        return find

    reach = from_every_vertex(graphs, search, "reached farthest")
    return reach.groupBy(KEY).agg(F.sum("reached").alias("reachable_pairs"), F.max("farthest").alias("max_distance"))


def routes_to(graph: list[list[int]], start: int, wanted: set[int]) -> dict[int, list[int]]:
    """A shortest route from ``start`` to each wanted vertex that one leads to.

    The search ends when all of them are met.
    """
    before, queue, left = {start: None}, [start], wanted - {start}
    for v in queue:
        if not left:
            break
        for w in graph[v]:
            if w not in before:
                before[w] = v
                queue.append(w)
                left.discard(w)
    routes = {}
    for end in wanted & before.keys():
        route = [end]
        while before[route[-1]] is not None:
            route.append(before[route[-1]])
        routes[end] = route[::-1]
    return routes


def answered_pairs(batches):
    """A route for every asked pair that has one, from rows of a graph and its ``asked`` pairs."""
    names = [KEY, "source", "destination", "route"]
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch.column(name)[k].as_py() for name in batch.schema.names}
            graph, vertices = following(row["vertices"], row["src"], row["dst"]), row["vertices"]
            places, wanted = {name: k for k, name in enumerate(vertices)}, {}
            for pair in row["asked"]:
                wanted.setdefault(pair["source"], set()).add(places[pair["destination"]])
            for source in wanted.keys() & places.keys():
                routes = routes_to(graph, places[source], wanted[source])
                found = [[vertices[v] for v in route] for route in routes.values()]
                columns = [[row[KEY]] * len(found), [source] * len(found), [x[-1] for x in found], found]
                kinds = (pa.int64(), pa.string(), pa.string(), pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, kinds)], names)


def asked_routes(graphs: DataFrame, asked: DataFrame) -> DataFrame:
    """(request_id, source, destination, route): a shortest route for each asked pair that has one.

    ``asked`` has (request_id, source, destination). Only asked sources are searched from,
    each until its destinations are met.
    """
    known = graphs.select(KEY, F.explode("vertices").alias("destination"))
    pairs = asked.select(KEY, "source", "destination").distinct().join(known, [KEY, "destination"], "left_semi")
    sizes = broadcast_if_small(pairs.groupBy(KEY).agg(F.count(F.lit(1)).alias("n")))
    block = F.pmod(F.xxhash64("source"), F.ceil(F.col("n") / ASKED_PAIRS)).alias("block")
    blocks = pairs.join(sizes, KEY).groupBy(KEY, block).agg(F.collect_list(F.struct("source", "destination")).alias("asked"))
    return spread_searches(blocks.join(graphs, KEY)).mapInArrow(
        answered_pairs, f"{KEY} bigint, source string, destination string, route array<string>"
    )


def request_summary(graphs: DataFrame) -> DataFrame:
    """Per graph: vertices, edge rows, distinct edges, self-loops, reachable pairs, max distance."""
    ends = F.arrays_zip("src", "dst")
    count = lambda values, name: F.size(values).cast("bigint").alias(name)
    shape = graphs.select(
        KEY,
        count("vertices", "vertices"),
        count("src", "edges"),
        count(F.array_distinct(ends), "distinct_edges"),
        count(F.filter(ends, lambda edge: edge["src"] == edge["dst"]), "self_loops"),
    )
    return shape.join(reach_counts(graphs), KEY)


def latest_ok_request(valid: DataFrame) -> DataFrame:
    """The 'ok' request that is current after replaying all in (received_at, request_id) order."""
    ok = valid.where(F.col("status") == "ok")
    return ok.agg(F.max(F.struct("received_at", KEY)).alias("_m")).select(F.col(f"_m.{KEY}").alias(KEY))


def latest_per_pair(distances: DataFrame, valid: DataFrame) -> DataFrame:
    """Per (source, destination), the row of the latest request by (received_at, request_id)."""
    stamped = distances.join(valid.select(KEY, "received_at"), KEY)
    best = stamped.groupBy("source", "destination").agg(
        F.max(F.struct("received_at", KEY, "distance")).alias("_m")
    )
    return best.select(
        "source",
        "destination",
        F.col("_m.distance").alias("distance"),
        F.col(f"_m.{KEY}").alias(KEY),
        F.col("_m.received_at").alias("received_at"),
    )
