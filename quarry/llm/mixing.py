"""Mixing sources to target weights by repeating or thinning out their documents.

Words are summed per source, targets follow from the weights, and a source's repetition
rate is its target over its words. A document is emitted floor(rate) times, and once more
if a hash of it, read as a number from 0 to 1, lies below the rate's fraction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.text import stored
from quarry.sources.tables import broadcast_if_small, load

WORD = r"[^\x20\x09-\x0D]+"
MOST_REPEATS = 3


def source_targets(sizes: DataFrame, weights: tuple = (1, 2, 3), most: float = MOST_REPEATS) -> DataFrame:
    """(source, source_size, target) for rows of (source, size).

    Sources in code-point order, null last, take the weights in turn. The targets share
    all words by weight; one that exceeds ``most`` times its source's words is held
    there, and the others share what it leaves. Held sources are those with the least
    words for their weight, so sorting by that ratio finds them in one pass.
    """
    everywhere = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(place - 1, F.lit(len(weights))) + 1).cast("int"))
    totals = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weight)
        .withColumn("cap", most * F.col("source_size"))
        .withColumn("ratio", F.col("cap") / F.col("weight"))
    )
    order = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everywhere) - F.coalesce(F.sum("cap").over(earlier), F.lit(0))
    level = totals.withColumn("level", left / F.sum("weight").over(later))
    # The first source that isn't held sets the level for all from there on; of equal
    # ratios, that is the one with the highest level.
    common = F.min(F.when(F.col("ratio") >= F.col("level"), F.struct("ratio", -F.col("level")))).over(everywhere)
    return level.select(
        "source",
        "source_size",
        F.least("cap", -F.col("weight") * common["col2"]).cast("double").alias("target"),
    )


def repetition_plan(docs: DataFrame, weights: tuple = (1, 2, 3), seed: int = 17) -> DataFrame:
    """(doc_id, source, size, draw, source_size, target, copies): how often each document is taken.

    A null or empty text has size 0. Equal rows draw alike, and reruns draw the same.
    """
    sized = stored(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            draw(seed).alias("draw"),
        )
    )
    return with_copies(sized, source_targets(sized, weights))


def draw(seed: int):
    """A number from 0 to 1, by a hash of the document's id and text."""
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) / float(1 << 52)


def with_copies(rows: DataFrame, targets: DataFrame) -> DataFrame:
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    copies = F.floor(rate) + (F.col("draw") < rate - F.floor(rate)).cast("long")
    named = targets.withColumnRenamed("source", "target_source")
    return (
        rows.join(broadcast_if_small(named), F.col("source").eqNullSafe(F.col("target_source")))
        .drop("target_source")
        .withColumn("copies", copies)
    )


def mixed_documents(docs: DataFrame, weights: tuple = (1, 2, 3), seed: int = 17) -> DataFrame:
    """The documents of the mix, all their columns kept, repeated ones on several rows."""
    sizes = docs.select("source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    targets = source_targets(sizes, weights)
    inner = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document")
    planned = with_copies(docs.select("source", draw(seed).alias("draw"), inner), targets)
    return (
        planned.where("copies > 0")
        .select("document", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
        .select("document.*")
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each, by its source's target."""
    return repetition_plan(load(spark, data_dir, "documents")).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
        "copies",
    )
