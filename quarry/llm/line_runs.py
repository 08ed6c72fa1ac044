"""Deleting runs of lines that repeat an earlier document.

Every pair of consecutive lines has a hash, and so has every line of many words. The first
place of each hash is looked up for all of them. Every longer run is made of such pairs, so
it is found whole, even if no single earlier document is the first to hold all of its
pairs. Blank lines don't count as lines.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import stored
from quarry.sources.tables import broadcast_if_small, load

MANY_WORDS = 50  # a line of more words is a passage by itself
BLANK = r"^[\x20\x09-\x0D]*$"
WORD = r"[^\x20\x09-\x0D]+"
REST = 1 << 30  # more lines than a text can have


def outside(batches):
    """(doc, spans): the lines that none of a document's runs holds, as first line from 1 and count."""
    for batch in batches:
        spans = []
        for runs in batch.column("runs").to_pylist():
            at, own = 0, []
            for start, end in sorted((run["start"], run["end"]) for run in runs):
                if start > at:
                    own.append({"first": at + 1, "count": start - at})
                at = max(at, end)
            spans.append([*own, {"first": at + 1, "count": REST}])
        kind = pa.list_(pa.struct([("first", pa.int32()), ("count", pa.int32())]))
        yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(spans, kind)], ["doc", "spans"])


def without_repeated_runs(docs: DataFrame) -> DataFrame:
    """``docs`` without lines that repeat a run of an earlier place, with ``removed_lines``.

    Places are ordered by doc_id, text and line. A run has two lines at least, or one of more
    than ``MANY_WORDS`` words. Lines are compared without outer spaces. Equal rows count as
    one document, so they stay alike. Null texts and rows without a doc_id are left as they
    are. All other columns are kept.
    """
    key = F.struct(F.col("doc_id").cast("long").alias("id"), F.md5("text").alias("key"))
    keyed = docs.withColumn("_doc", F.when(F.col("doc_id").isNotNull() & F.col("text").isNotNull(), key))
    numbered = F.transform(
        F.split("text", "\n"),
        lambda line, k: F.struct(
            F.xxhash64(F.trim(line)).alias("hash"),
            k.alias("number"),
            line.rlike(BLANK).alias("blank"),
            ((F.length(line) > 2 * MANY_WORDS) & (F.regexp_count(line, F.lit(WORD)) > MANY_WORDS)).alias("long"),
        ),
    )
    lines = F.filter(numbered, lambda line: ~line["blank"])
    run = lambda value, first, last: F.struct(value.alias("hash"), first["number"].alias("start"), (last["number"] + 1).alias("end"))
    following = F.slice("lines", F.lit(2), F.greatest(F.size("lines") - 1, F.lit(0)))
    pairs = F.zip_with(F.slice("lines", F.lit(1), F.size(following)), following, lambda a, b: run(F.xxhash64(a["hash"], b["hash"]), a, b))
    single = F.transform(F.filter("lines", lambda line: line["long"]), lambda line: run(line["hash"], line, line))
    marks = stored(
        keyed.where("_doc is not null")
        .select(F.col("_doc").alias("doc"), lines.alias("lines"))
        .select("doc", F.concat(pairs, single).alias("runs"))
        .dropDuplicates(["doc"])
        .select("doc", F.inline("runs"))
    )
    firsts = marks.groupBy("hash").agg(F.min(F.struct("doc", "start")).alias("begin"), F.count(F.lit(1)).alias("n")).where("n > 1")
    kind = marks.schema["doc"].dataType.simpleString()
    kept = (
        marks.join(firsts, "hash")
        .where(F.struct("doc", "start") > F.col("begin"))
        .groupBy("doc")
        .agg(F.collect_list(F.struct("start", "end")).alias("runs"))
        .mapInArrow(outside, f"doc {kind}, spans array<struct<first: int, count: int>>")
        .select(F.col("doc").alias("_doc"), F.col("spans").alias("_spans"))
    )
    all_lines = F.split("text", "\n")
    cut = lambda lines: F.flatten(F.transform("_spans", lambda span: F.slice(lines, span["first"], span["count"])))
    left = F.transform(F.array(all_lines), cut)[0]  # splits a text once, not for each span
    joined = keyed.join(broadcast_if_small(kept), "_doc", "left").withColumn("_kept", F.when(F.col("_spans").isNotNull(), left))
    cleaned = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(F.array_join("_kept", "\n")).alias("text")
    removed = F.when(F.col("_spans").isNull(), 0).otherwise(F.size(all_lines) - F.size("_kept"))
    return joined.select(*(cleaned if c == "text" else F.col(f"`{c}`") for c in docs.columns), removed.alias("removed_lines"))


def remove_repeated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the runs of lines that an earlier one holds."""
    return without_repeated_runs(load(spark, data_dir, "documents").select("doc_id", "text"))
