"""Searching route networks that are held as edge tables, too large for one row or machine.

All start places of all graphs are searched together, breadth first: each round joins the
places reached last to their edges and drops those reached before. A network is never
brought together in one place; between rounds, only row counts reach Spark's driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir
from quarry.sources.tables import MAX_BROADCAST_ROWS, broadcast_if_small

REACHED = ["graph", "source", "destination"]
# Results of so many rounds are read side by side before they are stored as one.
ROUNDS_APART = 16
# Reached places that a task compares or stores together, about 50 MB in memory.
ROWS_TOGETHER = 500_000


def stored_and_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """``df`` stored once, marked for broadcast if it has few rows, and its number of rows.

    A round's newly reached places are few next to the network. Broadcasting them leaves the
    edges and earlier results where they are, so that a round shuffles neither.
    """
    stored = df.checkpoint()
    count = stored.count()
    return (F.broadcast(stored) if count <= MAX_BROADCAST_ROWS else stored), count


def dealt(reached: list[DataFrame], rows: int) -> DataFrame:
    """The results of all rounds as one table, in parts that keep their size as ``rows`` grow."""
    whole = reduce(DataFrame.unionByName, reached)
    cores = whole.sparkSession.sparkContext.defaultParallelism
    return whole.repartition(max(cores, -(-rows // ROWS_TOGETHER)), *REACHED)


def first_reached(found: DataFrame, count: int, reached: list[DataFrame], rows: int) -> DataFrame:
    """The ``count`` rows of ``found`` that are in none of the ``rows`` rows of earlier rounds.

    Few found places are broadcast to the earlier results. Many are dealt out with them: joined to each
    round on its own, they would meet all rounds in the same tasks.
    """
    if count > MAX_BROADCAST_ROWS:
        return dealt([found], rows + count).join(dealt([x.select(*REACHED) for x in reached], rows + count), REACHED, "left_anti")
    earlier = reduce(DataFrame.unionByName, reached)
    known, _ = stored_and_counted(earlier.join(found, REACHED, "left_semi").select(*REACHED))
    return found.join(known, REACHED, "left_anti")


def distinct_edges(edges: DataFrame) -> DataFrame:
    return edges.select("graph", "src", "dst").dropna().distinct().checkpoint()


def ends_of(edges: DataFrame) -> DataFrame:
    return edges.select("graph", F.explode(F.array("src", "dst")).alias("place"))


def network_distances(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """(graph, source, destination, distance): the fewest edges from each start to each place it reaches.

    ``edges`` has directed edges (graph, src, dst); ``starts`` has places (place), searched from in
    every graph where they are an end of an edge, or only in their own (graph, place). A start reaches itself at distance 0; places
    it can't reach have no row. Edges with a null are ignored, and repeated edges, repeated starts
    and self-loops change nothing. The search takes one round for each edge of its longest route.
    """
    checkpoint_dir(edges.sparkSession)
    arcs = distinct_edges(edges)
    own = [c for c in ("graph", "place") if c in starts.columns]
    begun = ends_of(arcs).join(starts.select(*own).distinct(), own, "left_semi").distinct()
    newest, count = stored_and_counted(
        begun.select("graph", F.col("place").alias("source"), F.col("place").alias("destination"), F.lit(0).cast("bigint").alias("distance"))
    )
    reached, rows, distance = [newest], count, 0
    while count:
        distance += 1
        onward = arcs.join(newest.withColumnRenamed("destination", "src"), ["graph", "src"])
        found, candidates = stored_and_counted(onward.select("graph", "source", F.col("dst").alias("destination")).distinct())
        further = first_reached(found, candidates, reached, rows)
        newest, count = stored_and_counted(further.withColumn("distance", F.lit(distance).cast("bigint")))
        reached.append(newest)
        rows += count
        if len(reached) > ROUNDS_APART:
            reached = [dealt(reached, rows).checkpoint()]
    return reduce(DataFrame.unionByName, reached)


def affected_starts(distances: DataFrame, before: DataFrame, after: DataFrame, starts: DataFrame) -> DataFrame:
    """(graph, place): the starts whose distances can change when the edges ``before`` become those ``after``.

    ``distances`` are those of ``before``. A new edge matters to a start if it leads somewhere in fewer
    steps than known. A closed one matters if some place then has no edge left that enters it from one
    step closer to the start. All other starts keep their distances. Also affected are starts that are new
    in a graph or no longer there. If edges are only added, or only closed, the distances of all
    these starts do change.
    """
    old, new = distinct_edges(before), distinct_edges(after)
    opened, closed = (broadcast_if_small(a.join(b, a.columns, "left_anti")) for a, b in ((new, old), (old, new)))
    reached = distances.select(*REACHED, "distance")
    at_source = reached.select("graph", "source", F.col("destination").alias("src"), (F.col("distance") + 1).alias("through"))
    led_to = lambda edges, rows: rows.join(edges, ["graph", "src"]).withColumnRenamed("dst", "destination").drop("src")

    nearer = led_to(opened, at_source).join(reached, REACHED, "left").where("distance is null or through < distance")
    weakened = led_to(closed, at_source).join(reached, REACHED).where("through = distance").select(*REACHED, "distance").distinct().checkpoint()
    entering = weakened.join(new.withColumnRenamed("dst", "destination"), ["graph", "destination"])
    still_held = entering.join(at_source, ["graph", "source", "src"]).where("through = distance")
    further = weakened.join(still_held.select(*REACHED), REACHED, "left_anti")

    known = reached.where("source = destination").select("graph", F.col("source").alias("place"))
    there = ends_of(new).join(starts.select("place").distinct(), "place", "left_semi").select("graph", "place").distinct()
    come, gone = there.join(known, ["graph", "place"], "left_anti"), known.join(there, ["graph", "place"], "left_anti")
    changed = (x.select("graph", F.col("source").alias("place")) for x in (nearer, further))
    return reduce(DataFrame.unionByName, [*changed, come, gone]).distinct()


def updated_distances(distances: DataFrame, before: DataFrame, after: DataFrame, starts: DataFrame) -> DataFrame:
    """The result of :func:`network_distances` for ``after``, from that for ``before``.

    Only starts that the changed edges can affect are searched from.
    """
    checkpoint_dir(distances.sparkSession)
    affected = broadcast_if_small(affected_starts(distances, before, after, starts))
    kept = distances.join(affected.withColumnRenamed("place", "source"), ["graph", "source"], "left_anti")
    again = affected.join(starts.select("place").distinct(), "place", "left_semi")
    return kept.select(*REACHED, "distance").unionByName(network_distances(after, again))
