"""Route request bodies against a Python model of graph extraction, on generated bodies."""

import json
import random

from quarry.operators import graph as G


def model(body):
    """The graph text of a body, or None."""
    if body is None:
        return None
    try:
        value = json.loads(body)
        if isinstance(value, str):
            value = json.loads(value)
    except ValueError:
        return None
    if isinstance(value, dict) and isinstance(value.get("graph"), str):
        return value["graph"]
    return None


def generated_bodies(rng, n):
    # Made-up request bodies for the test, some deliberately invalid.
    names = ["A", " B", "Kōrin", 'Q"uote', "back\\slash", "Saint-É", "tab\tname", ""]
    out = []
    for _ in range(n):
        graph = ",".join(f"{rng.choice(names)}->{rng.choice(names)}" for _ in range(rng.randint(0, 4)))
        kind = rng.random()
        if kind < 0.4:
            out.append(json.dumps({"graph": graph}, ensure_ascii=rng.random() < 0.5))
        elif kind < 0.55:
            out.append(json.dumps(json.dumps({"graph": graph, "extra": [1, {"a": 2}]})))
        elif kind < 0.65:
            out.append(json.dumps({"graph": rng.choice([5, None, [graph], {"g": graph}, True])}))
        elif kind < 0.75:
            out.append(json.dumps({"Graph": graph}))
        elif kind < 0.85:
            out.append(json.dumps(json.dumps(json.dumps({"graph": graph}))))
        else:
            out.append(rng.choice([None, "", "{", '{"graph": "A->B"', "[]", "5", '"plain text"']))
    return out


def test_graph_extraction_follows_the_model(spark):
    rng = random.Random(17)
    bodies = generated_bodies(rng, 400)
    df = spark.createDataFrame(
        [(i, b) for i, b in enumerate(bodies)], "request_id bigint, body string"
    ).selectExpr("request_id", "timestamp_ntz'2026-02-01 00:00:00' as received_at", "body")
    got = {r.request_id: r.graph for r in G.parse_requests(df).collect()}
    mismatches = [(bodies[i], got[i], model(bodies[i])) for i in range(len(bodies)) if got[i] != model(bodies[i])]
    assert not mismatches, mismatches[:10]
