"""Registers maintained from the update stream, and reads answered alongside it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import registers as RG
from quarry.operators.asof import asof_max
from quarry.session import child_names, path_exists
from quarry.sources.tables import broadcast_if_small, merge_into_buckets, spread
from quarry.streaming.common import batch_folder, earlier_batches, state_on_disk, trigger_options

UPDATE_SCHEMA = (
    "update_id BIGINT, key STRING, seq BIGINT, sent_at TIMESTAMP_NTZ, "
    "received_at TIMESTAMP_NTZ, payload STRING"
)
READ_SCHEMA = "read_id BIGINT, key STRING, read_at TIMESTAMP_NTZ"
ACK_SCHEMA = "update_id BIGINT, num BIGINT, status STRING"


def merge_latest(spark: SparkSession, winners: DataFrame, table_path: str) -> None:
    """Merge per-key winners into the register table; the larger (seq, num) stays.

    The rule is commutative and idempotent, so batches applied late, out of order or
    twice leave the same table. Only the buckets of these keys are rewritten.
    """
    merge_into_buckets(spark, winners.select("key", "num", "seq"), table_path, ["key"], newest=["seq", "num"])


def start_registers(
    spark: SparkSession,
    updates_dir: str,
    table_path: str,
    acks_dir: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Validate and apply every write arriving under ``updates_dir``.

    Copies of a write are merged in Spark's state store, over all batches, by the rule of the batch
    job: a copy can bring the key or payload that earlier ones lacked. Per micro-batch, accepted
    winners are merged into the keyed table, and an acknowledgement (update_id, num, status) is
    written for each write whose outcome is new. That is once per write, or twice if it was
    rejected until a later copy completed it (see :func:`acknowledgements`). Rejected writes never
    reach the table.
    """
    updates = spark.readStream.schema(UPDATE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(updates_dir)
    # The time of a batch, which stays the same when the batch is repeated.
    first = lambda name, held=None: F.min("batch" if held is None else F.when(held.isNotNull(), F.col("batch"))).alias(name)
    # Dealt out by write before payloads are read, as a batch can be one large file.
    merged = RG.distinct_updates(
        updates.repartition("update_id").withColumn("batch", F.current_timestamp()),
        first("seen"),
        first("with_key", F.col("key")),
        first("with_payload", F.col("payload")),
    )
    decided = F.when(F.col("status") == "ok", F.greatest("with_key", "with_payload")).otherwise(F.col("seen"))
    outcomes = RG.acknowledge(merged).withColumn("is_new", decided == F.current_timestamp())

    def apply(batch: DataFrame, batch_id: int) -> None:
        acks = batch.checkpoint()
        new = acks.where("is_new").select("update_id", "num", "status")
        new.write.mode("overwrite").parquet(batch_folder(acks_dir, batch_id))
        merge_latest(spark, RG.latest_values(acks), table_path)

    with state_on_disk(spark):  # a row for every write ever received
        return (
            outcomes.writeStream.outputMode("update")
            .foreachBatch(apply)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger_options(available_now))
            .start()
        )


def acknowledgements(spark: SparkSession, acks_dir: str) -> DataFrame:
    """One acknowledgement per write: the accepting one, if there is any."""
    acks = spark.read.schema(ACK_SCHEMA).parquet(acks_dir)
    return acks.groupBy("update_id").agg(F.max("num").alias("num"), F.max("status").alias("status"))


def _answer(history: DataFrame, reads: DataFrame) -> DataFrame:
    events = history.select("key", F.col("received_at").alias("t"), F.struct("seq", "num").alias("_w"))
    probes = reads.select("key", F.col("read_at").alias("t"), "read_id")
    found = asof_max(events, probes, ["key"], "_w", "read_id")
    answers = found.select("read_id", F.coalesce("_w.num", F.lit(0)).cast("bigint").alias("num"))
    return answers.join(reads, "read_id").select("read_id", "key", "read_at", "num")


def _answered(spark: SparkSession, out_dir: str) -> DataFrame:
    """All answers written so far, with ``turn``, which is larger for later ones."""
    answers = spark.read.schema(f"{ANSWER_SCHEMA}, batch_id STRING").parquet(out_dir)
    batch = F.regexp_extract("batch_id", "[0-9]+$", 0).cast("bigint")
    return answers.withColumn("turn", F.struct(batch.alias("batch"), F.col("batch_id").startswith("drained").alias("drained")))


def _corrected(spark: SparkSession, completed: DataFrame, history: DataFrame, out_dir: str, batch_id: int) -> DataFrame:
    """New answers for reads that earlier batches answered without a write completed only now."""
    changed = broadcast_if_small(completed.groupBy("key").agg(F.min("received_at").alias("since")))
    earlier = _answered(spark, out_dir).where(F.col("turn.batch") < batch_id)
    reads = earlier.join(changed, "key").where("read_at >= since").select("read_id", "key", "read_at").distinct()
    return _answer(history.join(changed, "key", "left_semi"), reads.checkpoint())


ANSWER_SCHEMA = "read_id BIGINT, key STRING, read_at TIMESTAMP_NTZ, num BIGINT"
HISTORY_SCHEMA = "key STRING, seq BIGINT, num BIGINT, received_at TIMESTAMP_NTZ"


def start_register_reads(
    spark: SparkSession,
    updates_dir: str,
    reads_dir: str,
    work_dir: str,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Answer reads arriving on one stream with the value held at read time.

    Both streams are unioned into one query. Accepted writes are appended to a history
    folder per batch; a read is answered once the update stream has passed its read
    time (all writes received at or before it are then known), otherwise it waits in a
    pending folder. Writes are expected in received_at order, as the update log is. Copies of a
    write that lack its key or payload are kept until another copy has it; reads answered in
    between are then answered anew. Answers go to ``out_dir/batch_id=N``, and :func:`read_answers` gives the
    last one for each read. Call :func:`drain_reads` when both streams are complete to answer
    what is still pending.
    """
    updates = spark.readStream.schema(UPDATE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(updates_dir)
    reads = spark.readStream.schema(READ_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(reads_dir)
    both = updates.select(
        F.lit("u").alias("_kind"), "update_id", "key", "seq", "sent_at", "received_at", "payload",
        F.lit(None).cast("bigint").alias("read_id"), F.lit(None).cast("timestamp_ntz").alias("read_at"),
    ).unionByName(
        reads.select(
            F.lit("r").alias("_kind"), F.lit(None).cast("bigint").alias("update_id"), "key",
            F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("timestamp_ntz").alias("sent_at"),
            F.lit(None).cast("timestamp_ntz").alias("received_at"), F.lit(None).cast("string").alias("payload"),
            "read_id", "read_at",
        )
    )
    history_dir = f"{work_dir}/history"
    pending_dir = f"{work_dir}/pending"
    incomplete_dir = f"{work_dir}/incomplete"

    def left_by_last_batch(folder: str, batch_id: int, schema: str) -> DataFrame:
        path = batch_folder(folder, batch_id - 1)
        return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = spread(batch).checkpoint()  # a batch can be one large file
        ups = batch.where(F.col("_kind") == "u").drop("_kind", "read_id", "read_at")
        incomplete = left_by_last_batch(incomplete_dir, batch_id, UPDATE_SCHEMA)
        copies = incomplete.unionByName(ups)
        writes = RG.acknowledge(RG.distinct_updates(copies, F.count("payload").alias("payloads"))).checkpoint()
        accepted = RG.accepted(writes).select("update_id", "key", "seq", "num", "received_at")
        accepted.drop("update_id").write.mode("overwrite").parquet(batch_folder(history_dir, batch_id))
        lacking = broadcast_if_small(writes.where("key is null or payloads = 0").select("update_id"))
        copies.join(lacking, "update_id", "left_semi").write.mode("overwrite").parquet(batch_folder(incomplete_dir, batch_id))
        completed = accepted.join(incomplete.select("update_id").distinct(), "update_id", "left_semi").checkpoint()
        history = earlier_batches(spark, history_dir, batch_id + 1, HISTORY_SCHEMA)
        # As text, which no time zone of the driver's Python changes.
        reached = history.agg(F.max("received_at").cast("string").alias("_w")).first()["_w"]
        previous = left_by_last_batch(pending_dir, batch_id, READ_SCHEMA)
        new_reads = batch.where(F.col("_kind") == "r").select("read_id", "key", "read_at")
        open_reads = previous.unionByName(new_reads)
        if reached is None:
            ready = open_reads.where(F.lit(False))
            later = open_reads
        else:
            # Writes arrive in received_at order, so every write received before the newest
            # arrival seen is known; one received at that very instant may still follow.
            known = F.lit(reached).cast("timestamp_ntz")
            ready = open_reads.where(F.col("read_at") < known)
            later = open_reads.where(F.col("read_at") >= known)
        answers = _answer(history.join(ready.select("key").distinct(), "key", "left_semi"), ready)
        if path_exists(spark, out_dir) and not completed.isEmpty():
            answers = answers.unionByName(_corrected(spark, completed, history, out_dir, batch_id))
        answers.write.mode("overwrite").parquet(batch_folder(out_dir, batch_id))
        later.write.mode("overwrite").parquet(batch_folder(pending_dir, batch_id))

    return (
        both.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now))
        .start()
    )


def drain_reads(spark: SparkSession, work_dir: str, out_dir: str) -> None:
    """Answer reads still pending after the last batch, once both streams are complete.

    They are pending no longer then, so a stream that goes on doesn't answer them again.
    """
    pending_root = f"{work_dir}/pending"
    ids = [int(n.split("=", 1)[1]) for n in child_names(spark, pending_root) if n.startswith("batch_id=")]
    if not ids:
        return
    last = max(ids)
    history = earlier_batches(spark, f"{work_dir}/history", last + 1, HISTORY_SCHEMA)
    waiting = spark.read.schema(READ_SCHEMA).parquet(batch_folder(pending_root, last)).checkpoint()
    _answer(history, waiting).write.mode("append").parquet(f"{out_dir.rstrip('/')}/batch_id=drained-{last}")
    waiting.limit(0).write.mode("overwrite").parquet(batch_folder(pending_root, last))


def read_answers(spark: SparkSession, out_dir: str) -> DataFrame:
    """(read_id, num): the last answer to each read."""
    return _answered(spark, out_dir).groupBy("read_id").agg(F.max_by("num", "turn").alias("num"))
