"""Reading the input tables and keeping keyed output tables.

Input tables are Parquet files named after the table inside one folder. Output tables
are Parquet folders with a declared key. Their writers write a complete new folder beside
the table, refuse to store a key twice, and then exchange the two folders by name. A write
that fails leaves the table as it was; one that stops between the two renames is undone
when the table is next opened.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.session import child_names, delete_path, path_exists, rename_path


# Tables whose rows are parsed or expanded row by row before any shuffle (tokens, CSV
# fields, generated draws); the others start with an aggregation or join that shuffles.
PARSED_BEFORE_SHUFFLE = {"corpus_lines", "order_lines", "sample_requests"}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir`` (``<data_dir>/<name>.parquet``).

    A table parsed row by row before its first shuffle is spread over the cores when it
    is stored as fewer splits than there are cores (one small file, one row group), so
    the parsing does not run in a single task. Large inputs already scan in many splits
    and are left as they are.
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return spread(df) if name in PARSED_BEFORE_SHUFFLE else df


# Per-key lookup tables (one row per corpus, file or request) are broadcast up to this
# many rows; beyond it they are joined by a shuffle, with adaptive skew handling.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Store a small derived table once, count it, and mark it for broadcast if it fits.

    Joining a per-key table back to the rows it was derived from by a shuffle would
    send every row of a hot key (a corpus or file with a third of all rows) to one
    task; broadcasting the counted table keeps those rows where they are.
    """
    stored = df.checkpoint()
    return F.broadcast(stored) if stored.count() <= max_rows else stored


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism when it has fewer partitions."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


# Table folders that this process has written, and so may delete once they are replaced.
_written: set[str] = set()


def scan_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a keyed table, after undoing a replacement that stopped halfway."""
    undo_replacement(spark, path)
    return spark.read.parquet(path)


def undo_replacement(spark: SparkSession, path: str) -> None:
    """Put the old folder back if the table's name is free because a replacement stopped."""
    if not path_exists(spark, path):
        parent, _, name = path.rstrip("/").rpartition("/")
        old = sorted(x for x in child_names(spark, parent or "/") if x.startswith(f"{name}.old-"))
        if old:
            rename_path(spark, f"{parent}/{old[-1]}", path)


def ensure_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Create an empty table at ``path`` if none exists; an existing one keeps its rows."""
    undo_replacement(spark, path)
    if not path_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def clear_table(spark: SparkSession, path: str) -> DataFrame:
    """Drop every row and keep the table, with its schema, in place."""
    replace_table(spark.createDataFrame([], scan_table(spark, path).schema), path, [])
    return spark.read.parquet(path)


def duplicate_keys(df: DataFrame, keys) -> DataFrame:
    """Keys that occur on more than one row."""
    return df.groupBy(*keys).count().where(F.col("count") > 1)


def check_unique(df: DataFrame, keys) -> None:
    """Raise if any key would be stored twice (one small aggregation job)."""
    dup = duplicate_keys(df, keys).limit(1).collect() if keys else []
    if dup:
        raise ValueError(f"write would store key {dict(dup[0].asDict())} twice")


def replace_table(df: DataFrame, path: str, keys, sort_by=None) -> None:
    """Replace the whole table with ``df``, which may read the table itself.

    The rows are written once, to a folder of their own, and checked there. Only then do the
    folders change names. The old one is deleted if this process wrote it; one that it found
    stays beside the table. Sorting within files by the leading key lets Parquet row-group
    statistics skip files on lookups.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    order = sort_by or keys
    new, old = f"{path}.new-{uuid.uuid4().hex}", f"{path}.old-{uuid.uuid1().time:020d}"
    try:
        (df.sortWithinPartitions(*order) if order else df).write.mode("errorifexists").parquet(new)
        check_unique(spark.read.parquet(new).select(*keys), keys)
    except Exception:
        delete_path(spark, new)
        raise
    undo_replacement(spark, path)
    replaced = path_exists(spark, path)
    if replaced:
        rename_path(spark, path, old)
    rename_path(spark, new, path)
    if replaced and path in _written:
        delete_path(spark, old)
    _written.add(path)


def upsert_table(
    spark: SparkSession, new_rows: DataFrame, path: str, keys, schema: StructType | str | None = None
) -> None:
    """Insert rows with new keys and replace rows whose key is already stored."""
    if schema is not None:
        ensure_table(spark, path, schema)
    old = scan_table(spark, path)
    kept = old.join(new_rows.select(*keys), list(keys), "left_anti")
    replace_table(kept.unionByName(new_rows.select(*old.columns)), path, keys)


# Buckets of a new bucketed table. With more of them, a merge of few keys rewrites less.
BUCKETS = 64


def restore_buckets(spark: SparkSession, path: str) -> list[str]:
    """Names of a table's bucket folders, after putting back those whose replacement stopped halfway."""
    names = child_names(spark, path)
    found = {name for name in names if name.startswith("bucket=")}
    for name in sorted((name for name in names if name.startswith(".old-")), reverse=True):
        bucket = name.split("-", 2)[2]
        if bucket not in found:
            rename_path(spark, f"{path}/{name}", f"{path}/{bucket}")
            found.add(bucket)
    return sorted(found)


def merge_into_buckets(
    spark: SparkSession, new_rows: DataFrame, path: str, keys, newest=None, buckets: int = BUCKETS
) -> None:
    """Insert rows by key into a table kept in buckets; only the buckets of these keys are rewritten.

    A row replaces the stored one of the same key. With ``newest``, a list of columns, the one that is
    larger in these stays instead, so merging rows late or twice does no harm. The table's
    number of buckets is fixed by its first merge and kept in its column ``bucket``. A merge that stops
    halfway leaves every bucket either as it was or merged, and can be repeated.
    """
    path, keys = path.rstrip("/"), list(keys)
    stored = restore_buckets(spark, path)
    total = int(stored[0].rpartition("-of-")[2]) if stored else buckets
    bucket = F.concat(F.pmod(F.hash(*keys), F.lit(total)).cast("string"), F.lit(f"-of-{total}"))
    merged = new_rows.withColumn("bucket", bucket).checkpoint()
    touched = [f"bucket={row[0]}" for row in merged.select("bucket").distinct().collect()]  # no more than buckets
    before = [f"{path}/{name}" for name in touched if name in stored]
    if before:
        old = spark.read.schema(merged.schema).option("basePath", path).parquet(*before)
        if newest is None:
            old = old.join(merged.select(*keys), keys, "left_anti")
        merged = old.unionByName(merged)
    if newest is not None:
        others = [c for c in new_rows.columns if c not in (*keys, *newest)]
        best = F.max(F.struct(*newest, *others)).alias("_best")
        merged = merged.groupBy("bucket", *keys).agg(best).select("bucket", *keys, "_best.*").select(*new_rows.columns, "bucket")
    new = f"{path}/.new-{uuid.uuid4().hex}"
    try:
        merged.repartition("bucket").sortWithinPartitions("bucket", *keys).write.partitionBy("bucket").parquet(new)
        if touched:
            check_unique(spark.read.parquet(new).select(*keys), keys)
        for name in touched:
            target, old = f"{path}/{name}", f"{path}/.old-{uuid.uuid1().time:020d}-{name}"
            if name in stored:
                rename_path(spark, target, old)
            rename_path(spark, f"{new}/{name}", target)
            if name in stored and target in _written:
                delete_path(spark, old)
            _written.add(target)
    finally:
        delete_path(spark, new)
