"""Searches of edge tables against a breadth-first search of each graph in memory."""

import random
from collections import deque

from pyspark.sql import functions as F

from quarry.operators import networks
from quarry.plans.routes import store_network_distances

EDGES = "graph string, src string, dst string"


def searched(edges, starts):
    """(graph, source, destination, distance) rows by a queue."""
    following = {}
    for graph, src, dst in edges:
        if None not in (graph, src, dst):
            following.setdefault((graph, src), set()).add(dst)
            following.setdefault((graph, dst), set())
    found = set()
    for graph, source in following:
        if source in starts:
            distances, queue = {source: 0}, deque([source])
            while queue:
                place = queue.popleft()
                for further in following[graph, place] - distances.keys():
                    distances[further] = distances[place] + 1
                    queue.append(further)
            found |= {(graph, source, place, distance) for place, distance in distances.items()}
    return found


def random_edges(seed):
    """Made-up graphs of different density, with nulls, self-loops and repeated edges."""
    chance = random.Random(seed)
    edges = [(g, str(chance.randrange(n)), str(chance.randrange(n))) for g, n in (("a", 20), ("b", 60)) for _ in range(70)]
    edges += edges[:5] + [("a", "3", None), (None, "1", "2"), ("b", None, "4"), ("c", "1", "1")]
    return edges


def test_distances_equal_a_search_in_memory(spark, monkeypatch):
    starts = ["1", "2", "3", "3", "nowhere"]
    for seed, most in ((1, 1_000_000), (2, 3)):  # the second time, without broadcasts
        monkeypatch.setattr(networks, "MAX_BROADCAST_ROWS", most)
        edges = random_edges(seed)
        rows = networks.network_distances(
            spark.createDataFrame(edges, EDGES), spark.createDataFrame([(s,) for s in starts], "place string")
        )
        got = [tuple(r) for r in rows.select("graph", "source", "destination", "distance").collect()]
        assert len(got) == len(set(got)) and set(got) == searched(edges, starts)


def test_many_found_places_meet_all_rounds_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(networks, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(networks, "ROWS_TOGETHER", 20)
    places = lambda first, end: spark.range(first, end).selectExpr("'a' graph", "'0' source", "cast(id as string) destination")
    rounds = [places(k * 20, k * 20 + 20).withColumn("distance", F.lit(k)).checkpoint() for k in range(10)]
    further = networks.first_reached(places(150, 250).checkpoint(), 100, rounds, 200)
    assert {int(r.destination) for r in further.collect()} == set(range(200, 250))
    assert further.rdd.getNumPartitions() == 15


def test_a_long_route_is_followed_to_its_end_and_stored(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(networks, "ROUNDS_APART", 4)
    edges = [("line", str(k), str(k + 1)) for k in range(11)]
    starts = spark.createDataFrame([("0",)], "place string")
    for _ in range(2):  # a second search replaces the table
        table = store_network_distances(spark, spark.createDataFrame(edges, EDGES), starts, f"{scratch_dir}/line")
    assert {(r.destination, r.distance) for r in table.collect()} == {(str(k), k) for k in range(12)}
    empty = networks.network_distances(spark.createDataFrame([], EDGES), starts)
    assert empty.count() == 0


def test_edits_are_followed_from_affected_starts_only(spark):
    chance, names = random.Random(5), [str(k) for k in range(0, 60, 4)] + ["new", "nowhere"]
    starts = spark.createDataFrame([(s,) for s in names], "place string")
    table = lambda edges: spark.createDataFrame(edges, EDGES)
    edges = sorted({e for e in random_edges(3) if None not in e})
    closing = [e for e in edges if chance.random() < 0.04 or e[0] == "c"]
    opening = [(g, str(chance.randrange(60)), str(chance.randrange(60))) for g in "ab"] + [("b", "new", "8"), ("d", "4", "4")]
    left = [e for e in edges if e not in closing]
    for after, exact in ((edges + opening, True), (left, True), (left + opening, False), (edges + edges[:3], True)):
        old, new = searched(edges, set(names)), searched(after, set(names))
        known = spark.createDataFrame(sorted(old), "graph string, source string, destination string, distance long")
        changed = {row[:2] for row in old ^ new}
        found = {tuple(r) for r in networks.affected_starts(known, table(edges), table(after), starts).collect()}
        assert found == changed if exact else changed <= found
        assert len(found) < len({row[:2] for row in old | new})
        if not exact:
            rows = [tuple(r) for r in networks.updated_distances(known, table(edges), table(after), starts).collect()]
            assert len(rows) == len(new) and set(rows) == new
