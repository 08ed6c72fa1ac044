"""The distance table kept current from a stream of route requests, and live answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import graph as G
from quarry.plans.routes import validated_requests
from quarry.sources.tables import ensure_table, replace_table
from quarry.streaming.common import batch_folder, trigger_options

REQUEST_SCHEMA = "request_id BIGINT, received_at TIMESTAMP_NTZ, body STRING"
QUESTION_SCHEMA = (
    "question_id BIGINT, session_id STRING, asked_at TIMESTAMP_NTZ, source STRING, destination STRING"
)
# The table carries the request that produced it, so a later batch can tell whether
# its own graph is newer; readers select the first three columns.
TABLE_SCHEMA = (
    "source STRING, destination STRING, distance BIGINT, request_id BIGINT, received_at TIMESTAMP_NTZ"
)


def newest_request(rows: DataFrame) -> Row | None:
    """(received_at, request_id) of the newest request among the rows, None without rows.

    The time is text, which sorts alike and which no time zone of the driver's Python changes.
    """
    newest = rows.agg(F.max(F.struct("received_at", G.KEY)).alias("_m")).where("_m is not null")
    return newest.select(F.col("_m.received_at").cast("string").alias("received_at"), f"_m.{G.KEY}").first()


def start_distance_refresh(
    spark: SparkSession,
    requests_dir: str,
    table_path: str,
    rejected_dir: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Replace the distance table with each micro-batch's last valid graph.

    Rejected requests are recorded with their reason in ``rejected_dir/batch_id=N``.
    The batch's latest 'ok' request by (received_at, request_id) replaces the table only
    if it is newer than the request the table holds, so a replayed or late batch never
    puts an older graph back. The new rows are computed and checked before one overwrite.
    """
    requests = spark.readStream.schema(REQUEST_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(requests_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        valid = validated_requests(batch).checkpoint()
        valid.where(F.col("status") != "ok").select(G.KEY, "status").write.mode("overwrite").parquet(
            batch_folder(rejected_dir, batch_id)
        )
        candidate = newest_request(valid.where(F.col("status") == "ok"))
        if candidate is None:
            return
        held = newest_request(ensure_table(spark, table_path, TABLE_SCHEMA))
        if held is not None and tuple(held) >= tuple(candidate):
            return
        chosen = valid.where(F.col(G.KEY) == F.lit(candidate[G.KEY]))
        rows = G.all_pair_distances(G.whole_graphs(chosen)).select(
            "source",
            "destination",
            "distance",
            F.lit(candidate[G.KEY]).cast("bigint").alias(G.KEY),
            F.lit(candidate["received_at"]).cast("timestamp_ntz").alias("received_at"),
        )
        replace_table(rows, table_path, ["source", "destination"])

    return (
        requests.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now))
        .start()
    )


def start_distance_answers(
    spark: SparkSession,
    questions_dir: str,
    distances: DataFrame,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Answer questions arriving under ``questions_dir`` from a fixed distance table.

    A stream-static left join; the Parquet file sink and its checkpoint commit each
    batch once, so every question is answered exactly once across restarts.
    """
    questions = spark.readStream.schema(QUESTION_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(questions_dir)
    answers = questions.join(
        distances.select("source", "destination", "distance"), ["source", "destination"], "left"
    ).select("question_id", "distance")
    return (
        answers.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger_options(available_now))
        .start()
    )
