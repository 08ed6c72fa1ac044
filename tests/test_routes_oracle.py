"""Route-graph jobs against their reference SQL, on a regular and an odd data folder."""

import pytest

from quarry.plans import routes as R
from tests.oracle import assert_same, duck

CASES = [
    (R.route_request_parse, R.ROUTE_REQUEST_PARSE_SQL),
    (R.route_request_validation, R.ROUTE_REQUEST_VALIDATION_SQL),
    (R.graph_edges, R.GRAPH_EDGES_SQL),
    (R.graph_vertices, R.GRAPH_VERTICES_SQL),
    (R.graph_adjacency, R.GRAPH_ADJACENCY_SQL),
    (R.all_pairs_per_request, R.ALL_PAIRS_PER_REQUEST_SQL),
    (R.reachable_pairs_per_request, R.REACHABLE_PAIRS_PER_REQUEST_SQL),
    (R.graph_request_summary, R.GRAPH_REQUEST_SUMMARY_SQL),
    (R.distance_table_refresh, R.DISTANCE_TABLE_REFRESH_SQL),
    (R.distance_table_merge, R.DISTANCE_TABLE_MERGE_SQL),
    (R.distance_answers, R.DISTANCE_ANSWERS_SQL),
    (R.question_hop_distance, R.QUESTION_HOP_DISTANCE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), duck(data_dir), sql)
