"""Matching misspelt names with known ones by the number of edits between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import WHITESPACE_RUN, case_fold
from quarry.sources.tables import broadcast_if_small

# Names with up to two edits between them share one of three pieces, moved by two places at most.
NEAR = 2
# Pieces of a known name: its length, the piece's number and its text.
KNOWN_PIECES = f"""
  transform(sequence(0, {NEAR}), k -> struct(length(name) as size, k as piece,
    substring(name, 1 + k * length(name) div {NEAR + 1},
      (k + 1) * length(name) div {NEAR + 1} - k * length(name) div {NEAR + 1}) as text))"""
# Where a similar name has these pieces, for every length and shift that two edits allow.
TYPED_PIECES = f"""
  array_distinct(flatten(flatten(transform(sequence(greatest(0, length(name) - {NEAR}), length(name) + {NEAR}), size ->
    transform(sequence(0, {NEAR}), k ->
      transform(sequence(greatest(0, k * size div {NEAR + 1} - {NEAR}), k * size div {NEAR + 1} + {NEAR}), start ->
        struct(size, k as piece, substring(name, cast(1 + start as int),
          cast((k + 1) * size div {NEAR + 1} - k * size div {NEAR + 1} as int)) as text)))))))"""


def comparable(name: Column) -> Column:
    """A name without regard to case and outer white space."""
    return F.regexp_replace(case_fold(name), rf"{WHITESPACE_RUN}\z|\A{WHITESPACE_RUN}", "")


def fewest_edits(pairs: DataFrame) -> DataFrame:
    """Of (name, other, edits), those with the fewest edits of each name, with all ties."""
    order = Window.partitionBy("name").orderBy("edits")
    return pairs.withColumn("_rank", F.rank().over(order)).where("_rank = 1").drop("_rank")


def closest_names(typed: DataFrame, known: DataFrame) -> DataFrame:
    """(typed, suggestion, edits): for each distinct ``typed`` name the ``known`` ones with the fewest edits.

    An edit inserts, deletes or replaces one character; case and outer white space don't matter. Names
    within two edits are found by a join on shared pieces. Only those typed names that are
    further from all known ones are compared with each of them. Without known names there are no rows.
    """
    typed = typed.select("typed", comparable(F.col("typed")).alias("name")).distinct().checkpoint()
    known = known.select("known", comparable(F.col("known")).alias("other")).distinct().checkpoint()
    names, others = typed.select("name").distinct(), known.select("other").distinct()
    pieces = others.select("other", F.explode(F.expr(KNOWN_PIECES.replace("name", "other"))).alias("piece"))
    likely = names.select("name", F.explode(F.expr(TYPED_PIECES)).alias("piece")).join(pieces, "piece")
    edits = F.levenshtein("name", "other").alias("edits")
    near = fewest_edits(likely.select("name", "other").distinct().select("name", "other", edits).where(F.col("edits") <= NEAR)).checkpoint()
    far = broadcast_if_small(names.join(near, "name", "left_anti"))
    found = near.unionByName(fewest_edits(others.crossJoin(far).select("name", "other", edits)))
    return typed.join(found, "name").join(known, "other").select("typed", F.col("known").alias("suggestion"), "edits")
