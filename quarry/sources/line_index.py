"""An index of text files by the byte position of every line, to fetch few lines of large files.

The index is built in one pass over the files. Lines are then read by their position, so a
sample of a text costs as many small reads as it has lines, whatever the text's size.
"""

from __future__ import annotations

import sys

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.lines import read_numbered_lines

# The reads below are shipped with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINES_TOGETHER = 10_000  # lines of a file whose positions are summed up at a time
READ_AHEAD = 64 << 10  # bytes fetched at once; lines that lie close together share a read


def line_positions(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """(file_path, line_no, byte_offset, n_bytes, partition columns...) for every line of the files.

    Lines end at a line feed, which ``n_bytes`` leaves out, and count from 0. Sizes are summed
    up within groups of ``LINES_TOGETHER`` lines, and each group starts where those before it
    end, so no file has to pass through one task.
    """
    lines = read_numbered_lines(spark, path, schema=schema)
    group = F.floor(F.col("line_no") / LINES_TOGETHER).alias("_group")
    sizes = lines.select("*", F.octet_length("line").cast("bigint").alias("n_bytes"), group).drop("line").checkpoint()
    taken = F.sum(F.col("n_bytes") + 1)
    earlier = Window.partitionBy("file_path").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.groupBy("file_path", "_group").agg(taken.alias("_size")).select(
        "file_path", "_group", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start")
    )
    before = Window.partitionBy("file_path", "_group").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.col("_start") + F.coalesce(F.col("_before"), F.lit(0))
    return (
        sizes.withColumn("_before", taken.over(before))
        .join(starts, ["file_path", "_group"])
        .withColumn("byte_offset", offset)
        .drop("_group", "_start", "_before")
    )


def read_lines(batches):
    """Add ``line`` to rows of (file_path, byte_offset, n_bytes), which come in file order."""
    path = file = None
    for batch in batches:
        lines = []
        for uri, offset, size in zip(*(batch.column(c).to_pylist() for c in ("file_path", "byte_offset", "n_bytes"))):
            if uri != path:
                if file is not None:
                    file.close()
                system, name = FileSystem.from_uri(uri)
                path, file, start, held = uri, system.open_input_file(name), 0, b""
            if not start <= offset <= offset + size <= start + len(held):
                start, held = offset, file.read_at(max(size, READ_AHEAD), offset)
            lines.append(held[offset - start : offset - start + size])
        yield batch.append_column("line", pa.array(lines, pa.binary()).cast(pa.string()))
    if file is not None:
        file.close()


def fetch_lines(positions: DataFrame) -> DataFrame:
    """Add ``line`` to rows of an index, reading only the parts of the files that hold them.

    Rows are dealt over the tasks by their place in the files, so many lines of one large file
    are read by many tasks, and neighbouring lines together.
    """
    spread = int(positions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = positions.repartitionByRange(spread, "file_path", "byte_offset").sortWithinPartitions("file_path", "byte_offset")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in positions.schema.fields)
    return placed.mapInArrow(read_lines, f"{schema}, line string")
