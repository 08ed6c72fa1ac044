"""Spreading documents over shards through a fixed set of virtual slots.

Every document hashes into one of some thousands of slots, and a versioned table says
which shard holds which slot. Rebalancing edits that table: it moves whole slots, as few
as even out the shards' bytes, and never rehashes a document. The table has one row per
slot, whatever the size of the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.text import stored
from quarry.session import path_exists
from quarry.sources.tables import load

SLOTS = 8192


def with_virtual_slot(docs: DataFrame, id_col="doc_id", text_col="text", slots=SLOTS) -> DataFrame:
    """Add ``virtual_slot``: the hash of a document's id and text, modulo the slots."""
    return docs.withColumn("virtual_slot", F.pmod(F.xxhash64(id_col, text_col), F.lit(slots)).cast("int"))


def first_slot_map(spark: SparkSession, shards: int, slots: int = SLOTS) -> DataFrame:
    """Version 1 of a slot map: slots dealt to the shards in turn."""
    return spark.range(0, slots, 1, 1).select(
        F.lit(1).alias("version"),
        F.col("id").cast("int").alias("virtual_slot"),
        F.pmod("id", F.lit(shards)).cast("int").alias("shard"),
    )


def rebalanced(slot_map: DataFrame, slot_bytes: DataFrame, shards: int) -> DataFrame:
    """The next version of a slot map, with the shards' bytes evened out.

    A shard keeps its largest slots while they fit into an equal share. The others move,
    largest first, each to the shard with the fewest bytes. A slot without bytes stays.
    ``shards`` may differ from the number in the map: slots of shards that are gone move.
    """
    sized = slot_map.join(slot_bytes, "virtual_slot", "left").fillna(0, ["bytes"])
    share = F.sum("bytes").over(Window.partitionBy()) / shards
    by_size = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    marked = sized.withColumn("share", share).withColumn(
        "stays",
        (F.col("shard") < shards) & ((F.sum("bytes").over(by_size) <= F.col("share")) | (F.col("bytes") == 0)),
    )
    # One row holds the map while the slots that move are dealt out: it has `slots` entries.
    row = marked.agg(
        F.max("version").alias("version"),
        F.array(*(F.sum(F.when(F.col("stays") & (F.col("shard") == s), F.col("bytes")).otherwise(0)) for s in range(shards))).alias("loads"),
        F.sort_array(
            F.collect_list(F.when(~F.col("stays"), F.struct("bytes", "virtual_slot"))), asc=False
        ).alias("moving"),
        F.collect_list(F.when(F.col("stays"), F.struct("virtual_slot", "shard"))).alias("staying"),
    )
    target = lambda loads: (F.array_position(loads, F.array_min(loads)) - 1).cast("int")
    dealt = F.aggregate(
        "moving",
        F.struct(F.col("loads").alias("loads"), F.expr("array_repeat(0, 0)").alias("to")),
        lambda state, slot: F.struct(
            F.transform(
                state["loads"],
                lambda load, i: F.when(i == target(state["loads"]), load + slot["bytes"]).otherwise(load),
            ).alias("loads"),
            F.array_append(state["to"], target(state["loads"])).alias("to"),
        ),
        lambda state: state["to"],
    )
    moved = F.arrays_zip(F.col("moving.virtual_slot").alias("virtual_slot"), dealt.alias("shard"))
    return row.select(
        (F.col("version") + 1).alias("version"), F.inline(F.concat("staying", moved))
    )


def store_slot_map(slot_map: DataFrame, path: str) -> None:
    """Add one version of a slot map to the table at ``path``; earlier versions stay."""
    slot_map.coalesce(1).write.mode("append").partitionBy("version").parquet(path)


def read_slot_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame | None:
    """A version of the slot map at ``path``, the newest by default; None if there is none."""
    if not path_exists(spark, path):
        return None
    versions = spark.read.parquet(path)
    wanted = F.lit(version) if version else versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == wanted)


def assign_shards(docs: DataFrame, shards: int = 8, slots: int = SLOTS, map_path: str | None = None) -> DataFrame:
    """Documents with ``virtual_slot`` and ``shard``, the shards' bytes being near equal.

    The slot map starts from the newest one at ``map_path``, if given, and its next
    version is stored there. A null text has no bytes; each row counts one byte more.
    Equal rows share a slot. Columns of the same names are replaced.
    """
    spark = docs.sparkSession
    placed = with_virtual_slot(docs.drop("virtual_slot", "shard"), slots=slots)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    slot_bytes = placed.groupBy("virtual_slot").agg(F.sum(size).alias("bytes"))
    old = read_slot_map(spark, map_path) if map_path else None
    slot_map = stored(rebalanced(old or first_slot_map(spark, shards, slots), slot_bytes, shards))
    if map_path:
        store_slot_map(slot_map, map_path)
    return placed.join(F.broadcast(slot_map.select("virtual_slot", "shard")), "virtual_slot")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard out of eight, and its place among the shard's rows.

    Places (``slot``) count from 0 without gaps. They follow the virtual slots, then the
    ids, so numbering needs no shard as a whole in one task.
    """
    docs = load(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    narrow = stored(
        with_virtual_slot(docs).select(
            "doc_id",
            (F.octet_length(text).cast("long") + 1).alias("size"),
            F.crc32(text).alias("text_crc32"),
            "virtual_slot",
        )
    )
    per_slot = stored(narrow.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")))
    slot_map = rebalanced(first_slot_map(spark, 8), per_slot.drop("n"), 8)
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slot_map.join(per_slot, "virtual_slot").select(
        "virtual_slot", "shard", "version", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return (
        narrow.withColumn("place", place)
        .join(F.broadcast(offsets), "virtual_slot")
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("bytes").alias("law"),
            "shard",
            (F.col("offset") + F.col("place") - 1).alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
            "virtual_slot",
            F.col("version").alias("map_version"),
        )
    )
