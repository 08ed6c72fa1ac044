"""Order exports filtered as they arrive in a watched folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import orders as O
from quarry.sources.lines import number_lines, with_positions
from quarry.streaming.common import batch_folder, trigger_options


def start_order_filter(
    spark: SparkSession,
    watch_dir: str,
    out_dir: str,
    checkpoint: str,
    batch_bytes: int = 256 << 20,
    available_now: bool = True,
) -> StreamingQuery:
    """Filter every export file arriving under ``watch_dir`` into CSV under ``out_dir``.

    A micro-batch takes the files that wait, up to ``batch_bytes`` and at least one, so many small
    exports need few batches. Each file is read whole within one of them (the source schema is one text line),
    its lines numbered, typed with its own header and filtered like the batch job. Kept
    rows go to ``out_dir/batch_id=N``; a replayed batch rewrites its own folder, and the
    checkpoint records which files were consumed, so nothing is lost or written twice.
    """
    source = (
        spark.readStream.schema("value STRING")
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .option("maxBytesPerTrigger", batch_bytes)
        .text(watch_dir)
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch, first_line=1)
        # Stored before filtering, so the filter does not inline the CSV parsing.
        typed = O.typed_orders(lines, "file_path").checkpoint()
        kept = O.electronics_paypal_over_300(typed).select(*O.ORDER_COLUMNS)
        O.write_orders_csv(kept, batch_folder(out_dir, batch_id))

    writer = with_positions(source).writeStream.foreachBatch(apply).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(**trigger_options(available_now))
    return writer.start()


def read_filtered(spark: SparkSession, out_dir: str) -> DataFrame:
    """All rows written by the stream so far, as the ten typed order columns."""
    return O.read_orders_csv(spark, out_dir).select(*O.ORDER_COLUMNS)
