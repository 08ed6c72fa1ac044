"""Plain text files read back as lines numbered by their position in each file.

Spark's text source splits large files, packs small ones together, and numbers
nothing. Line numbers are rebuilt in two passes, like ``zipWithIndex``:

1. every row gets its file, the start offset of its split and an id that increases
   within the task (``monotonically_increasing_id``); a split's rows are contiguous
   lines, so per (file, split) the row count and smallest id are all that is needed;
2. a running sum of the split sizes in offset order gives each split's first line
   number, joined back by (file, split) - one small row per split.

Both passes read one stored copy of the lines. Two reads of the files could be split
differently, for instance after the cluster has grown, and would not fit together. The
per-split table is stored and counted before it is broadcast, so the broadcast is of a
known size; beyond the bound it is joined by a shuffle instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir

# One row per file split; above this many splits the offsets are shuffle-joined.
MAX_BROADCAST_SPLITS = 2_000_000


def read_numbered_lines(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    first_line: int = 0,
    recursive: bool = False,
) -> DataFrame:
    """(file_path, line_no, line, partition columns...) for every line of the files.

    Lines end at '\\n' only, so a carriage return or other separator inside a line is
    kept as text. ``first_line`` is the number of each file's first line (0 or 1).
    ``schema`` may name partition columns of a ``key=value`` folder layout, typed.
    """
    reader = spark.read.option("lineSep", "\n")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if schema:
        reader = reader.schema(schema)
    return number_lines(with_positions(reader.text(path)), first_line)


def with_positions(raw: DataFrame) -> DataFrame:
    """Tag rows straight from the text source (batch or stream) with their file and split."""
    extra = [c for c in raw.columns if c != "value"]
    return raw.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("value").alias("line"),
        *extra,
    )


def number_lines(tagged: DataFrame, first_line: int = 0) -> DataFrame:
    """Turn :func:`with_positions` rows into (file_path, line_no, line, other columns...).

    ``tagged`` must not have been shuffled (a batch read, or one micro-batch of a file
    stream): rows of one file split are then contiguous and in file order within their
    task, which is what the per-task row id relies on.
    """
    checkpoint_dir(tagged.sparkSession)
    rows = tagged.withColumn("_rid", F.monotonically_increasing_id()).checkpoint()
    extra = [c for c in rows.columns if c not in ("file_path", "_split", "_rid", "line")]
    splits = rows.groupBy("file_path", "_split").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first")
    )
    before = Window.partitionBy("file_path").orderBy("_split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.select(
        "file_path",
        "_split",
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    ).checkpoint()
    if offsets.count() <= MAX_BROADCAST_SPLITS:
        offsets = F.broadcast(offsets)
    numbered = rows.join(offsets, ["file_path", "_split"])
    line_no = F.col("_offset") + F.col("_rid") - F.col("_first") + F.lit(first_line)
    return numbered.select("file_path", line_no.cast("bigint").alias("line_no"), "line", *extra)
