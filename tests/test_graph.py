"""Route graphs: validation, shape, shortest distances, the stack search, the tables."""

import itertools
import json
import random
from collections import deque

import pytest
from pyspark.sql import functions as F

from quarry.operators import graph as G
from quarry.plans import routes as R


def requests_df(spark, graphs):
    rows = [
        (i, f"2026-02-01 00:00:{i:02d}", None if g is None else json.dumps({"graph": g}))
        for i, g in enumerate(graphs)
    ]
    df = spark.createDataFrame(rows, "request_id bigint, received_at string, body string")
    return df.selectExpr("request_id", "cast(received_at as timestamp_ntz) as received_at", "body")


def distances(spark, graph):
    valid = R.validated_requests(requests_df(spark, [graph]))
    rows = G.all_pair_distances(G.whole_graphs(valid)).collect()
    return {(r.source, r.destination): r.distance for r in rows}


def bfs_all_pairs(graph):
    pieces = [p.split("->", 1) for p in graph.split(",")]
    verts = {v for p in pieces for v in p}
    adj = {}
    for s, d in pieces:
        adj.setdefault(s, []).append(d)
    out = {}
    for s in verts:
        dist = {s: 0}
        q = deque([s])
        while q:
            v = q.popleft()
            for w in adj.get(v, []):
                if w not in dist:
                    dist[w] = dist[v] + 1
                    q.append(w)
        for t in verts:
            out[(s, t)] = dist.get(t, -1)
    return out


def test_four_city_tree(spark):
    d = distances(spark, "Chicago->Urbana,Urbana->Springfield,Chicago->Lafayette")
    assert len(d) == 16
    assert d[("Chicago", "Chicago")] == 0
    assert d[("Chicago", "Urbana")] == 1
    assert d[("Chicago", "Springfield")] == 2
    assert d[("Chicago", "Lafayette")] == 1
    assert d[("Urbana", "Springfield")] == 1
    assert d[("Urbana", "Lafayette")] == -1
    assert d[("Lafayette", "Springfield")] == -1


def test_adjacency_keeps_order_and_repeats(spark):
    valid = R.validated_requests(requests_df(spark, ["Chicago->Urbana,Urbana->Springfield,Chicago->Lafayette", "A->A,A->B,A->B"]))
    adj = {(r.request_id, r.src): r.neighbors for r in G.graph_adjacency(G.graph_edges(valid)).collect()}
    assert adj[(0, "Chicago")] == ["Urbana", "Lafayette"]
    assert adj[(0, "Urbana")] == ["Springfield"]
    assert (0, "Springfield") not in adj
    assert adj[(1, "A")] == ["A", "B", "B"]


def test_two_routes_cycles_and_names(spark):
    assert distances(spark, "A->B,A->C,C->D,D->E,B->E")[("A", "E")] == 2
    cyc = distances(spark, "A->B,B->C,C->A")
    assert cyc[("A", "C")] == 2 and cyc[("C", "B")] == 2
    loops = distances(spark, "A->A,A->B,A->B")
    assert len(loops) == 4 and loops[("A", "A")] == 0 and loops[("B", "A")] == -1
    spaced = distances(spark, "A->B, B->C")
    assert spaced[("A", "C")] == -1 and (" B", "C") in spaced


def test_stack_search_reports_longer_routes(spark):
    valid = R.validated_requests(requests_df(spark, ["A->B,A->C,C->D,D->E,B->E", "B->E,A->C,C->D,D->E,A->B"]))
    rows = G.all_pair_distances(G.whole_graphs(valid), order=G.newest_first).collect()
    got = {(r.request_id, r.source, r.destination): r.distance for r in rows}
    assert got[(0, "A", "E")] == 3
    assert got[(0, "A", "A")] == 0 and got[(0, "E", "A")] == -1
    assert len([k for k in got if k[0] == 0]) == 25


def test_validation_statuses(spark):
    # Made-up graph texts for the test, most deliberately malformed.
    graphs = ["A->B", "", "A->B,", "A->B->C", "A-->B", "A->", "no arrow", None]
    valid = {r.request_id: r for r in R.validated_requests(requests_df(spark, graphs)).collect()}
    assert [valid[i].status for i in range(len(graphs))] == [
        "ok", "bad_edge", "bad_edge", "bad_edge", "ok", "ok", "bad_edge", "no_graph"
    ]
    edges = {(r.request_id, r.edge_pos): (r.src, r.dst) for r in G.graph_edges(R.validated_requests(requests_df(spark, graphs))).collect()}
    assert edges[(4, 0)] == ("A-", "B") and edges[(5, 0)] == ("A", "")


def test_body_forms(spark):
    # Made-up request bodies for the test, some deliberately invalid.
    bodies = [
        json.dumps({"graph": "A->B"}),
        json.dumps(json.dumps({"graph": "A->B"})),
        json.dumps({"graph": "A->B", "extra": [1, 2]}),
        json.dumps({"graph": 5}),
        json.dumps({"Graph": "A->B"}),
        "{not json",
        "",
        json.dumps({"graph": "Kōrin->B"}),
    ]
    df = spark.createDataFrame(
        [(i, b) for i, b in enumerate(bodies)], "request_id bigint, body string"
    ).selectExpr("request_id", "timestamp_ntz'2026-02-01 00:00:00' as received_at", "body")
    got = {r.request_id: r.graph for r in G.parse_requests(df).collect()}
    assert got == {0: "A->B", 1: "A->B", 2: "A->B", 3: None, 4: None, 5: None, 6: None, 7: "Kōrin->B"}


def test_random_graphs_match_breadth_first_search(spark):
    rng = random.Random(11)
    graphs = []
    for _ in range(12):
        names = [f"v{i}" for i in range(rng.randint(1, 9))]
        graphs.append(",".join(f"{rng.choice(names)}->{rng.choice(names)}" for _ in range(rng.randint(1, 15))))
    valid = R.validated_requests(requests_df(spark, graphs))
    got = {}
    for r in G.all_pair_distances(G.whole_graphs(valid)).collect():
        got.setdefault(r.request_id, {})[(r.source, r.destination)] = r.distance
    for i, g in enumerate(graphs):
        assert got[i] == bfs_all_pairs(g)


def test_long_chain_is_searched_in_blocks(spark):
    n = 5000
    valid = R.validated_requests(requests_df(spark, [",".join(f"n{i:04d}->n{i + 1:04d}" for i in range(n))]))
    graphs = G.whole_graphs(valid)
    counts = G.reach_counts(graphs).first()
    assert (counts.reachable_pairs, counts.max_distance) == (n * (n + 1) // 2, n)
    asked = spark.createDataFrame([(0, "n0000", f"n{n}"), (0, "n0007", "n0003"), (0, "n0001", "elsewhere")], "request_id bigint, source string, destination string")
    found = G.asked_routes(graphs, asked).collect()
    assert [(r.source, len(r.route), r.route[1]) for r in found] == [("n0000", n + 1, "n0001")]


def test_refresh_replaces_whole_table_and_keeps_it_on_bad_input(spark, scratch_dir):
    table = f"{scratch_dir}/refresh-table"
    R.refresh_distance_table(spark, requests_df(spark, ["A->B,B->C"]), table)
    assert spark.read.parquet(table).count() == 9
    R.refresh_distance_table(spark, requests_df(spark, ["X->Y"]), table)
    rows = {(r.source, r.destination): r.distance for r in spark.read.parquet(table).collect()}
    assert rows == {("X", "X"): 0, ("X", "Y"): 1, ("Y", "X"): -1, ("Y", "Y"): 0}
    R.refresh_distance_table(spark, requests_df(spark, ["", "A->B->C"]), table)
    assert spark.read.parquet(table).count() == 4


def test_merge_is_order_free_and_idempotent(spark, scratch_dir):
    reqs = requests_df(spark, ["A->B,B->C", "B->A", "C->A,A->B"])
    at_once = f"{scratch_dir}/merge-at-once"
    R.merge_distance_table(spark, reqs, at_once)
    one_by_one = f"{scratch_dir}/merge-one-by-one"
    for i in range(3):
        R.merge_distance_table(spark, reqs.where(f"request_id = {i}"), one_by_one)
    R.merge_distance_table(spark, reqs.where("request_id = 0"), one_by_one)
    cols = ["source", "destination", "distance", "request_id"]
    a = sorted(tuple(r) for r in spark.read.parquet(at_once).select(*cols).collect())
    b = sorted(tuple(r) for r in spark.read.parquet(one_by_one).select(*cols).collect())
    assert a == b
    assert ("A", "B", 1, 2) in a and ("B", "A", -1, 2) in a and ("B", "C", -1, 2) in a


@pytest.mark.parametrize("graph", ["A->B,B->C,C->D,D->A", "A->B,A->C,B->D,C->D,D->E"])
def test_reach_counts(spark, graph):
    valid = R.validated_requests(requests_df(spark, [graph]))
    est = G.reach_counts(G.whole_graphs(valid)).collect()[0]
    exact = sum(1 for (s, t), d in bfs_all_pairs(graph).items() if s != t and d != -1)
    assert est.reachable_pairs == exact


def test_pairs_are_unique(spark):
    d = distances(spark, "A->B,B->A,A->B")
    assert sorted(d) == sorted(itertools.product("AB", "AB"))


def random_graphs(rng, n):
    graphs = []
    for _ in range(n):
        names = [f"v{i}" for i in range(rng.randint(2, 12))]
        graphs.append(",".join(f"{rng.choice(names)}->{rng.choice(names)}" for _ in range(rng.randint(1, 20))))
    return graphs


def test_reachable_pairs_and_counts_match_breadth_first_search(spark):
    graphs = random_graphs(random.Random(5), 8)
    whole = G.whole_graphs(R.validated_requests(requests_df(spark, graphs)))
    got, counts = {}, {r.request_id: r.reachable_pairs for r in G.reach_counts(whole).collect()}
    for r in G.reachable_pairs(whole).collect():
        got.setdefault(r.request_id, {})[(r.source, r.destination)] = r.distance
    for i, graph in enumerate(graphs):
        want = {pair: d for pair, d in bfs_all_pairs(graph).items() if d >= 0}
        assert got[i] == want
        assert counts[i] == sum(s != t for s, t in want)


def test_asked_pairs_get_a_shortest_route(spark):
    rng = random.Random(21)
    graphs = random_graphs(rng, 5)
    pairs = [(i, s, t) for i, graph in enumerate(graphs) for s, t in bfs_all_pairs(graph) if s != t and rng.random() < 0.5]
    asked = spark.createDataFrame(pairs, "request_id bigint, source string, destination string")
    found = G.asked_routes(G.whole_graphs(R.validated_requests(requests_df(spark, graphs))), asked)
    routes = {(r.request_id, r.source, r.destination): r.route for r in found.collect()}
    for i, s, t in pairs:
        distance = bfs_all_pairs(graphs[i])[s, t]
        route = routes.get((i, s, t))
        assert (route is None) == (distance == -1)
        if route:
            assert (route[0], route[-1], len(route)) == (s, t, distance + 1)
            assert all(f"{a}->{b}" in graphs[i].split(",") for a, b in zip(route, route[1:]))


def test_churn_turns_each_distance_table_into_the_next(spark):
    graphs = ["A->B,B->C", "B->C,A->B", "A->C,C->D", "", *random_graphs(random.Random(3), 4)]
    rows = R.request_churn(requests_df(spark, graphs)).collect()
    table, before = bfs_all_pairs(graphs[0]), 0
    for i, graph in enumerate(graphs[1:], 1):
        own = [r for r in rows if r.request_id == i]
        if not graph:
            assert not own
            continue
        for r in own:
            assert r.previous_request_id == before
            assert table.pop((r.source, r.destination), None) == r.old_distance
            if r.new_distance is not None:
                table[r.source, r.destination] = r.new_distance
        assert table == bfs_all_pairs(graph)
        before = i
    assert not [r for r in rows if r.request_id < 2]


def test_named_tables_are_refreshed_alone(spark, scratch_dir):
    folder = f"{scratch_dir}/named-tables"
    refresh = lambda name, graphs: R.refresh_named_tables(spark, requests_df(spark, graphs), F.lit(name), folder)
    refresh("one", ["A->B,B->C", "A->B"])
    refresh("two", ["X->Y"])
    rows = refresh("none", ["not a graph"]).collect()
    assert sorted((r.table_name, r.source, r.destination, r.distance) for r in rows) == [
        ("one", "A", "A", 0), ("one", "A", "B", 1), ("one", "B", "A", -1), ("one", "B", "B", 0),
        ("two", "X", "X", 0), ("two", "X", "Y", 1), ("two", "Y", "X", -1), ("two", "Y", "Y", 0),
    ]
    assert {r.source for r in refresh("one", ["P->P"]).where("table_name = 'one'").collect()} == {"P"}
