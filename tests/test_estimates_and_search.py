"""Estimates within their stated error, and the last-in-first-out search against a model."""

import random

from quarry.operators import graph as G
from quarry.plans import routes as R
from quarry.plans import words as W
from tests.oracle import duck
from tests.test_graph import requests_df


def test_distinct_words_within_five_percent(spark, sf001):
    exact = dict(duck(sf001).sql(
        f"WITH {W._TOKENS_SQL} SELECT corpus, count(*) FROM whole_counts GROUP BY ALL"
    ).fetchall())
    tokens = dict(duck(sf001).sql(f"WITH {W._TOKENS_SQL} SELECT corpus, sum(n) FROM whole_counts GROUP BY ALL").fetchall())
    got = W.approx_distinct_words(spark, sf001).collect()
    assert {r.corpus for r in got} == set(exact)
    for r in got:
        assert abs(r.distinct_words - exact[r.corpus]) <= 0.05 * exact[r.corpus]
        assert r.exact_tokens == tokens[r.corpus]


def test_top_words_estimates_and_membership(spark, sf001):
    counts = {}
    for corpus, word, n in duck(sf001).sql(f"WITH {W._TOKENS_SQL} SELECT * FROM whole_counts").fetchall():
        counts.setdefault(corpus, {})[word] = n
    got = {}
    for r in W.approx_top_words(spark, sf001).collect():
        got.setdefault(r.corpus, {})[r.word] = r.n_est
    assert set(got) == set(counts)
    for corpus, listed in got.items():
        exact = counts[corpus]
        assert len(listed) == min(20, len(exact))
        for word, est in listed.items():
            assert abs(est - exact[word]) <= 0.01 * exact[word]
        floor = min(exact[w] for w in listed)
        assert all(n <= floor * 1.01 for w, n in exact.items() if w not in listed)


def test_reachable_pair_estimates(spark, sf001):
    exact = {r.request_id: r for r in R.graph_request_summary(spark, sf001).collect()}
    for r in R.approx_reachable_pairs(spark, sf001).collect():
        e = exact[r.request_id]
        assert r.vertices == e.vertices
        if e.reachable_pairs < 100:
            assert r.reachable_pairs == e.reachable_pairs
        else:
            assert abs(r.reachable_pairs - e.reachable_pairs) <= 0.05 * e.reachable_pairs


def stack_model(graph):
    pieces = [p.split("->", 1) for p in graph.split(",")]
    adj = {}
    for s, d in pieces:
        adj.setdefault(s, []).append(d)
    verts = {v for p in pieces for v in p}
    out = {}
    for s in verts:
        for t in verts:
            stack, visited, found = [(s, 0)], {s}, -1
            while stack:
                v, k = stack.pop()
                if v == t:
                    found = k
                    break
                for w in adj.get(v, []):
                    if w not in visited:
                        stack.append((w, k + 1))
                    visited.add(w)
            out[(s, t)] = found
    return out


def test_stack_search_matches_model_and_never_undercuts(spark):
    rng = random.Random(23)
    graphs = []
    for _ in range(10):
        names = [f"v{i}" for i in range(rng.randint(2, 10))]
        graphs.append(",".join(f"{rng.choice(names)}->{rng.choice(names)}" for _ in range(rng.randint(1, 25))))
    valid = R.validated_requests(requests_df(spark, graphs))
    whole = G.whole_graphs(valid)
    got = {}
    for r in G.all_pair_distances(whole, order=G.newest_first).collect():
        got.setdefault(r.request_id, {})[(r.source, r.destination)] = r.distance
    shortest = {}
    for r in G.all_pair_distances(whole).collect():
        shortest[(r.request_id, r.source, r.destination)] = r.distance
    for i, g in enumerate(graphs):
        assert got[i] == stack_model(g)
        for (s, t), d in got[i].items():
            sd = shortest[(i, s, t)]
            assert (d == -1) == (sd == -1) and d >= sd
    differing = {(r.request_id, r.source, r.destination): (r.shortest, r.reported) for r in G.search_differences(whole).collect()}
    assert differing == {k: (d, got[k[0]][k[1:]]) for k, d in shortest.items() if d != got[k[0]][k[1:]]}
