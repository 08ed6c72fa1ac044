"""The effect of closing a route against searching the graph again without it."""

import random

from quarry.operators import graph as G
from quarry.plans import routes as R
from tests.test_graph import bfs_all_pairs, requests_df


def closed(graph, edge):
    """(pairs cut off, pairs further apart, hops added) when all edges like ``edge`` are gone."""
    before = bfs_all_pairs(graph)
    ends = {place for piece in graph.split(",") for place in piece.split("->")}
    left = [piece for piece in graph.split(",") if piece != edge] + [f"{place}->{place}" for place in ends]
    after = bfs_all_pairs(",".join(left))  # the self-loops keep all places
    longer = [after[pair] - before[pair] for pair in before if after[pair] > before[pair] >= 0]
    return sum(after[pair] < before[pair] for pair in before), len(longer), sum(longer)


def test_closing_a_route_matches_a_new_search(spark, monkeypatch):
    chance = random.Random(8)
    graphs = ["a->b", "a->a", "a->b,a->b,b->a", "a->b,b->c,a->c,c->a"]
    for _ in range(25):
        places = chance.randint(2, 12)
        graphs.append(",".join(f"v{chance.randrange(places)}->v{chance.randrange(places)}" for _ in range(chance.randint(1, 3 * places))))
    whole = G.whole_graphs(R.validated_requests(requests_df(spark, graphs)))
    expected = {(i, *edge.split("->")): closed(graph, edge) for i, graph in enumerate(graphs) for edge in graph.split(",")}
    for block in (256, 3):  # in one block for each graph and in several
        monkeypatch.setattr(G, "BLOCK", block)
        rows = G.closure_effects(whole).collect()
        assert {tuple(r)[:3]: tuple(r)[3:] for r in rows} == expected and len(rows) == len(expected)
