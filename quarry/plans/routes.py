"""Route-graph jobs: request validation, graph shape, hop distances and the distance table.

Each job reads ``route_requests`` (request_id, received_at, body) and, for questions,
``route_questions`` from a data folder. Requests are deduplicated by id (a redelivered
request repeats its whole row), validated, and only 'ok' graphs are traversed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import graph as G
from quarry.operators.asof import asof_max
from quarry.operators.names import closest_names
from quarry.operators.networks import network_distances, updated_distances
from quarry.session import work_path
from quarry.sources.tables import ensure_table, load, replace_table, scan_table

DISTANCE_SCHEMA = "source STRING, destination STRING, distance BIGINT"
MERGED_SCHEMA = (
    "source STRING, destination STRING, distance BIGINT, request_id BIGINT, received_at TIMESTAMP_NTZ"
)


def validated_requests(requests: DataFrame) -> DataFrame:
    """Distinct requests with their graph text, status and edge count."""
    return G.validate_requests(G.parse_requests(requests))


def stored_valid_requests(requests: DataFrame) -> DataFrame:
    """Validated requests stored once, for jobs that use them in several branches."""
    return validated_requests(requests).checkpoint()


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return validated_requests(load(spark, data_dir, "route_requests"))


def _graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.whole_graphs(_valid(spark, data_dir))


def route_request_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The graph text of each distinct request, or null when the body has none."""
    return G.parse_requests(load(spark, data_dir, "route_requests"))


def route_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request classified 'ok', 'no_graph' or 'bad_edge', with its edge count."""
    return _valid(spark, data_dir).select(G.KEY, "status", "edges")


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered directed edges of every valid graph."""
    return G.graph_edges(_valid(spark, data_dir))


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vertices of every valid graph."""
    return _graphs(spark, data_dir).select(G.KEY, F.explode("vertices").alias("vertex"))


def graph_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-neighbours of each vertex in edge order, for every valid graph."""
    return G.graph_adjacency(G.graph_edges(_valid(spark, data_dir)))


def all_pairs_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hop distance of every ordered vertex pair of every valid graph (-1 if unreachable)."""
    return G.all_pair_distances(_graphs(spark, data_dir))


def reachable_pairs_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hop distances of the connected ordered pairs only, self pairs included."""
    return G.reachable_pairs(_graphs(spark, data_dir))


def graph_request_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices, edges, distinct edges, self-loops, reachable pairs and max distance per graph."""
    return G.request_summary(_graphs(spark, data_dir).checkpoint())


def route_closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every route of each valid graph, how many city pairs suffer if it closes."""
    effects = G.closure_effects(_graphs(spark, data_dir))
    return effects.withColumnsRenamed({"source": "src", "destination": "dst"})


def approx_reachable_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected ordered pairs per valid graph, counted without listing them."""
    return graph_request_summary(spark, data_dir).select(
        G.KEY, "vertices", F.col("reachable_pairs").cast("double").alias("reachable_pairs")
    )


def stack_search_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances a last-in-first-out search reports, for every ordered pair of each graph."""
    return G.all_pair_distances(_graphs(spark, data_dir), order=G.newest_first)


def search_order_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs where the last-in-first-out search reports more hops than the shortest path."""
    return G.search_differences(_graphs(spark, data_dir))


def previous_requests(valid: DataFrame) -> DataFrame:
    """(request_id, previous_request_id): each 'ok' request and the 'ok' one just before it.

    Requests are ordered by (received_at, request_id) within their day; the first of a day
    follows the last of the day before it that has any.
    """
    ok = valid.where(F.col("status") == "ok").select(
        F.to_date("received_at").alias("day"), F.struct("received_at", G.KEY).alias("at")
    )
    last = ok.groupBy("day").agg(F.max("at").alias("last"))
    carried = last.select(F.col("day").alias("next_day"), F.lag("last").over(Window.orderBy("day")).alias("carried"))
    earlier = F.lag("at").over(Window.partitionBy("day").orderBy("at"))
    return (
        ok.withColumn("earlier", earlier)
        .join(F.broadcast(carried), F.col("day").eqNullSafe(F.col("next_day")))
        .select(F.col(f"at.{G.KEY}").alias(G.KEY), F.coalesce("earlier", "carried")[G.KEY].alias("previous_request_id"))
        .where("previous_request_id is not null")
    )


def request_churn(requests: DataFrame) -> DataFrame:
    """Vertex pairs whose distance a valid request changed, against the valid one before it.

    A distance is null where that graph lacks the pair, so applying a request's rows to the
    earlier distance table gives its own.
    """
    valid = stored_valid_requests(requests)
    graphs, pairs = G.whole_graphs(valid).checkpoint(), previous_requests(valid).checkpoint()
    old = graphs.select(
        F.col(G.KEY).alias("previous_request_id"), F.col("src").alias("old_src"), F.col("dst").alias("old_dst"), F.col("vertices").alias("old")
    )
    both = graphs.join(pairs, G.KEY).join(old, "previous_request_id")
    union = F.array_sort(F.array_union("vertices", "old")).alias("vertices")
    changed = G.changed_distances(both.select(G.KEY, "src", "dst", "old_src", "old_dst", union))
    return changed.join(pairs, G.KEY).select(
        G.KEY, "previous_request_id", "source", "destination", "old_distance", "new_distance"
    )


def graph_request_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every valid route request changed in the distances of the one before it."""
    return request_churn(load(spark, data_dir, "route_requests"))


# --- the keyed distance table -------------------------------------------------------


def refresh_distance_table(spark: SparkSession, requests: DataFrame, table_path: str) -> DataFrame:
    """Replay requests in arrival order; each valid graph replaces the whole table.

    Replaying ends with the last 'ok' request by (received_at, request_id), so only that
    graph is traversed. Malformed requests are rejected before the table is touched;
    with no valid request the table keeps its rows. The new rows are computed and
    checked for duplicate keys before one overwrite replaces the old ones.
    """
    held = ensure_table(spark, table_path, DISTANCE_SCHEMA)
    valid = stored_valid_requests(requests)
    latest = G.latest_ok_request(valid).where(F.col(G.KEY).isNotNull())
    if latest.isEmpty():
        return held
    graph = G.whole_graphs(valid.join(latest, G.KEY, "left_semi"))
    rows = G.all_pair_distances(graph).select("source", "destination", "distance")
    replace_table(rows, table_path, ["source", "destination"])
    return spark.read.parquet(table_path)


def distance_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distance table after replaying every route request into a new table."""
    table = work_path(spark, "distance-table")
    return refresh_distance_table(spark, load(spark, data_dir, "route_requests"), table)


def merge_distance_table(spark: SparkSession, requests: DataFrame, table_path: str) -> DataFrame:
    """Upsert the all-pairs distances of every valid graph into one keyed table.

    Per (source, destination) the row of the latest request by (received_at,
    request_id) wins, whether it was stored before or arrives now, so merging requests
    one by one, all at once, or twice gives the same table. The table keeps the
    winning request's arrival time to compare later merges against.
    """
    ensure_table(spark, table_path, MERGED_SCHEMA)
    valid = stored_valid_requests(requests)
    new = G.latest_per_pair(G.all_pair_distances(G.whole_graphs(valid)), valid)
    old = spark.read.parquet(table_path)
    both = old.unionByName(new.select(*old.columns))
    merged = both.groupBy("source", "destination").agg(
        F.max(F.struct("received_at", G.KEY, "distance")).alias("_m")
    ).select(
        "source", "destination", "_m.distance", f"_m.{G.KEY}", "_m.received_at"
    )
    replace_table(merged, table_path, ["source", "destination"])
    return spark.read.parquet(table_path)


def distance_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid graph's distances merged into one table keyed by (source, destination)."""
    table = work_path(spark, "merged-distances")
    out = merge_distance_table(spark, load(spark, data_dir, "route_requests"), table)
    return out.select("source", "destination", "distance", G.KEY)


def store_network_distances(spark: SparkSession, edges: DataFrame, starts: DataFrame, table_path: str) -> DataFrame:
    """Search an edge table (graph, src, dst) from the places of ``starts`` (place) and keep the distances.

    The table at ``table_path`` is keyed by (graph, source, destination) and replaced in one write.
    """
    replace_table(network_distances(edges, starts), table_path, ["graph", "source", "destination"])
    return spark.read.parquet(table_path)


def refresh_network_distances(
    spark: SparkSession, before: DataFrame, after: DataFrame, starts: DataFrame, table_path: str
) -> DataFrame:
    """Bring a table of :func:`store_network_distances` up to date after an edit of its edges.

    ``before`` and ``after`` are the edge tables around the edit. Only the places whose distances it can
    change are searched from again; the table is replaced in one write.
    """
    rows = updated_distances(scan_table(spark, table_path), before, after, starts)
    replace_table(rows, table_path, ["graph", "source", "destination"])
    return spark.read.parquet(table_path)


def refresh_named_tables(spark: SparkSession, requests: DataFrame, table_name: Column, folder: str) -> DataFrame:
    """Replay requests into named distance tables under ``folder``; returns all tables' rows.

    ``table_name`` names a request's table, from its request_id and received_at, or is one
    name for all. A table ends up with the graph of its last valid request and is made if
    missing. All of them are replaced in one write; tables without a valid request stay.
    """
    valid = stored_valid_requests(requests)
    last = (
        valid.where(F.col("status") == "ok")
        .groupBy(table_name.alias("table_name"))
        .agg(F.max(F.struct("received_at", G.KEY)).alias("last"))
        .select("table_name", F.col(f"last.{G.KEY}").alias(G.KEY))
        .checkpoint()
    )
    distances = G.all_pair_distances(G.whole_graphs(valid.join(last, G.KEY, "left_semi")))
    rows = distances.join(last, G.KEY).select("source", "destination", "distance", "table_name")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("table_name").parquet(folder)
    return spark.read.schema(f"{DISTANCE_SCHEMA}, table_name STRING").parquet(folder)


def daily_distance_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """One distance table for each day's route requests, named paths_YYYYMMDD."""
    day = F.concat(F.lit("paths_"), F.date_format("received_at", "yyyyMMdd"))
    requests = load(spark, data_dir, "route_requests")
    return refresh_named_tables(spark, requests, day, work_path(spark, "daily-distances")).select(
        "table_name", "source", "destination", "distance"
    )


def answer_questions(questions: DataFrame, distances: DataFrame) -> DataFrame:
    """(question_id, distance): the stored distance of the exact pair asked, else null."""
    return questions.join(
        distances.select("source", "destination", "distance"), ["source", "destination"], "left"
    ).select("question_id", "distance")


def distance_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each chat question answered from the refreshed distance table."""
    table = distance_table_refresh(spark, data_dir)
    return answer_questions(load(spark, data_dir, "route_questions"), table)


def routes_at_question_time(requests: DataFrame, questions: DataFrame) -> DataFrame:
    """(question_id, request_id, distance, route) from the graph current when each was asked.

    The current graph is the 'ok' request with the latest (received_at, request_id) at
    or before asked_at (an as-of lookup). Only the asked pairs are searched for, each in
    its own graph. ``route`` names the cities of a shortest route, both ends included. It
    is null without one, and then ``distance`` is -1, or null without a graph or a name.
    """
    valid = stored_valid_requests(requests)
    ok = valid.where(F.col("status") == "ok").select(
        F.col("received_at").alias("t"), F.struct("received_at", G.KEY).alias("_cur")
    )
    probes = questions.select(F.col("asked_at").alias("t"), "question_id")
    current = asof_max(ok, probes, [], "_cur", "question_id").select(
        "question_id", F.col(f"_cur.{G.KEY}").alias(G.KEY)
    )
    asked = questions.join(current, "question_id").checkpoint()
    known = F.col(G.KEY).isNotNull() & F.col("source").isNotNull() & F.col("destination").isNotNull()
    same = F.col("source") == F.col("destination")
    found = G.asked_routes(G.whole_graphs(valid), asked.where(known & ~same))
    route = F.when(known & same, F.array("source")).otherwise(F.col("route"))
    return (
        asked.join(found, [G.KEY, "source", "destination"], "left")
        .withColumn("route", route)
        .withColumn("distance", F.when(known, F.coalesce(F.size("route") - 1, F.lit(-1))).cast("bigint"))
        .select("question_id", G.KEY, "distance", "route")
    )


def question_hop_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question's distance in the graph that was current when it was asked."""
    return question_routes(spark, data_dir).drop("route")


def question_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question answered with a shortest route in the graph current when it was asked."""
    return routes_at_question_time(load(spark, data_dir, "route_requests"), load(spark, data_dir, "route_questions"))


def unknown_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place names in questions that no valid graph has, with the most similar ones that some graph has."""
    known = graph_vertices(spark, data_dir).select(F.col("vertex").alias("known")).distinct().checkpoint()
    questions = load(spark, data_dir, "route_questions")
    asked = questions.select(F.explode(F.array_distinct(F.array("source", "destination"))).alias("typed")).dropna()
    counts = asked.groupBy("typed").agg(F.count(F.lit(1)).alias("questions"))
    unknown = counts.join(known, F.col("typed") == F.col("known"), "left_anti").checkpoint()
    closest = closest_names(unknown.select("typed"), known)
    return unknown.join(closest, "typed", "left").select("typed", "questions", "suggestion", "edits")


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return, used by the
# tests over tables registered as views under their own names. Shortest distances
# come from a keyed recursive query that only extends pairs not reached before.

_ROUTES_SQL = r"""
dedup AS (
  SELECT request_id, any_value(received_at) AS received_at, any_value(body) AS body
  FROM route_requests GROUP BY request_id),
unwrapped AS (
  SELECT request_id, received_at,
         CASE WHEN json_type(try_cast(body AS JSON)) = 'VARCHAR'
              THEN json_extract_string(try_cast(body AS JSON), '$') ELSE body END AS inner_body
  FROM dedup),
parsed AS (
  SELECT request_id, received_at,
         CASE WHEN json_type(try_cast(inner_body AS JSON)) = 'OBJECT'
               AND json_type(try_cast(inner_body AS JSON), '$.graph') = 'VARCHAR'
              THEN json_extract_string(try_cast(inner_body AS JSON), '$.graph') END AS graph
  FROM unwrapped),
validated AS (
  SELECT request_id, received_at, graph,
         CASE WHEN graph IS NULL THEN 'no_graph'
              WHEN list_bool_and(list_transform(string_split(graph, ','),
                     lambda p: (length(p) - length(replace(p, '->', ''))) = 2)) THEN 'ok'
              ELSE 'bad_edge' END AS status
  FROM parsed),
edges AS (
  SELECT request_id, (generate_subscripts(pieces, 1) - 1)::INT AS edge_pos,
         unnest(pieces) AS piece
  FROM (SELECT request_id, string_split(graph, ',') AS pieces FROM validated WHERE status = 'ok')),
edge_rows AS (
  SELECT request_id, edge_pos, split_part(piece, '->', 1) AS src, split_part(piece, '->', 2) AS dst
  FROM edges),
vertices AS (
  SELECT DISTINCT request_id, src AS vertex FROM edge_rows
  UNION SELECT DISTINCT request_id, dst FROM edge_rows),
arcs AS (SELECT DISTINCT request_id, src, dst FROM edge_rows WHERE src <> dst),
reach AS (
  WITH RECURSIVE r(request_id, source, destination, distance)
  USING KEY (request_id, source, destination) AS (
    SELECT request_id, vertex, vertex, 0::BIGINT FROM vertices
    UNION
    (SELECT r.request_id, r.source, a.dst, min(r.distance + 1)
     FROM r JOIN arcs a ON a.request_id = r.request_id AND a.src = r.destination
     LEFT JOIN recurring.r AS seen
       ON seen.request_id = r.request_id AND seen.source = r.source AND seen.destination = a.dst
     WHERE seen.destination IS NULL
     GROUP BY ALL))
  SELECT * FROM r),
all_pairs AS (
  SELECT s.request_id, s.vertex AS source, d.vertex AS destination,
         coalesce(r.distance, -1)::BIGINT AS distance
  FROM vertices s JOIN vertices d ON d.request_id = s.request_id
  LEFT JOIN reach r ON r.request_id = s.request_id AND r.source = s.vertex AND r.destination = d.vertex),
last_ok AS (
  SELECT request_id FROM validated WHERE status = 'ok'
  ORDER BY received_at DESC, request_id DESC LIMIT 1),
final_table AS (
  SELECT source, destination, distance FROM all_pairs WHERE request_id IN (SELECT request_id FROM last_ok))
"""

ROUTE_REQUEST_PARSE_SQL = f"WITH {_ROUTES_SQL} SELECT request_id, received_at, graph FROM parsed"

ROUTE_REQUEST_VALIDATION_SQL = f"""WITH {_ROUTES_SQL}
SELECT request_id, status,
       CASE WHEN status = 'ok' THEN len(string_split(graph, ','))::BIGINT END AS edges
FROM validated"""

GRAPH_EDGES_SQL = f"WITH {_ROUTES_SQL} SELECT request_id, edge_pos, src, dst FROM edge_rows"

GRAPH_VERTICES_SQL = f"WITH {_ROUTES_SQL} SELECT request_id, vertex FROM vertices"

GRAPH_ADJACENCY_SQL = f"""WITH {_ROUTES_SQL}
SELECT request_id, src, list(dst ORDER BY edge_pos) AS neighbors FROM edge_rows GROUP BY ALL"""

ALL_PAIRS_PER_REQUEST_SQL = f"WITH {_ROUTES_SQL} SELECT * FROM all_pairs"

REACHABLE_PAIRS_PER_REQUEST_SQL = f"""WITH {_ROUTES_SQL}
SELECT request_id, source, destination, distance::BIGINT AS distance FROM reach"""

GRAPH_REQUEST_SUMMARY_SQL = f"""WITH {_ROUTES_SQL}
SELECT v.request_id, v.vertices, e.edges, e.distinct_edges, e.self_loops,
       coalesce(r.reachable_pairs, 0)::BIGINT AS reachable_pairs,
       coalesce(r.max_distance, 0)::BIGINT AS max_distance
FROM (SELECT request_id, count(*)::BIGINT AS vertices FROM vertices GROUP BY ALL) v
JOIN (SELECT request_id, count(*)::BIGINT AS edges,
             count(DISTINCT (src, dst))::BIGINT AS distinct_edges,
             count(*) FILTER (WHERE src = dst)::BIGINT AS self_loops
      FROM edge_rows GROUP BY ALL) e USING (request_id)
LEFT JOIN (SELECT request_id, count(*) AS reachable_pairs, max(distance) AS max_distance
           FROM reach WHERE source <> destination GROUP BY ALL) r USING (request_id)"""

DISTANCE_TABLE_REFRESH_SQL = f"WITH {_ROUTES_SQL} SELECT * FROM final_table"

DISTANCE_TABLE_MERGE_SQL = f"""WITH {_ROUTES_SQL}
SELECT source, destination, arg_max(distance, (received_at, request_id)) AS distance,
       arg_max(request_id, (received_at, request_id)) AS request_id
FROM all_pairs JOIN validated USING (request_id) GROUP BY ALL"""

DISTANCE_ANSWERS_SQL = f"""WITH {_ROUTES_SQL}
SELECT q.question_id, t.distance FROM route_questions q
LEFT JOIN final_table t ON t.source = q.source AND t.destination = q.destination"""

QUESTION_HOP_DISTANCE_SQL = f"""WITH {_ROUTES_SQL},
current AS (
  SELECT q.question_id, q.source, q.destination,
         (SELECT v.request_id FROM validated v
          WHERE v.status = 'ok' AND v.received_at <= q.asked_at
          ORDER BY v.received_at DESC, v.request_id DESC LIMIT 1) AS request_id
  FROM route_questions q)
SELECT c.question_id, c.request_id,
       CASE WHEN c.request_id IS NULL OR c.source IS NULL OR c.destination IS NULL THEN NULL
            WHEN c.source = c.destination THEN 0
            ELSE coalesce(r.distance, -1) END::BIGINT AS distance
FROM current c LEFT JOIN reach r
  ON r.request_id = c.request_id AND r.source = c.source AND r.destination = c.destination"""
