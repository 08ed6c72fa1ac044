"""Finding licence names and notices in texts, also slightly changed ones.

The hash of every few consecutive words of every text is joined to the places where the
licence wordings have the same words. A match lies on a diagonal: its place in the text
minus its place in the wording. A copied wording puts many matches on one diagonal, and an
added or lost word moves the rest to a neighbouring one. Neighbouring diagonals are merged
into spans, and each span is verified by how much of the wording it holds.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.license_texts import NAMES, NOTICES, VARIANTS
from quarry.llm.text import ALPHANUMERIC, WordHasher, shingles, slices
from quarry.sources.tables import load

# Widths of the compared runs of words: short wordings have no longer ones, while runs of two
# ordinary words would match long notices everywhere.
SHORT, LONG = 2, 4
# Wordings of fewer words must be found whole and unchanged.
LEAST_CHANGEABLE = 20
# Of a longer one, so much must be there, with at most this share of words added or lost.
LEAST_SHARE = 0.8
SLACK = 0.1


class Wording(NamedTuple):
    label: str
    text: str
    base: bool  # one of the plain names, whose places are counted


WORDINGS = [
    *(Wording(label, text, True) for text, label in NAMES.items()),
    *(Wording(label, text, False) for text, label in VARIANTS.items()),
    *(Wording(label, text, False) for label, text in NOTICES.items()),
]


def runs_of_words(texts: pa.Array, width: int, hasher: WordHasher) -> tuple[pa.Array, np.ndarray]:
    """Each text's hashes of every ``width`` consecutive words, in order, and its number of words."""
    words = hasher.words(texts)
    hashes, bounds = shingles(words, width)
    return pa.LargeListArray.from_arrays(pa.array(bounds), pa.array(hashes.view(np.int64))), np.diff(words.bounds)


def wording_places(spark: SparkSession, wordings: list[Wording]) -> DataFrame:
    """One row per run of words of each wording: (hash, wording, at)."""
    hasher, rows = WordHasher(ALPHANUMERIC), []
    for number, wording in enumerate(wordings):
        text = pa.array([wording.text])
        n_words = int(np.diff(hasher.words(text).bounds)[0])
        hashes, _ = runs_of_words(text, SHORT if n_words < LEAST_CHANGEABLE else LONG, hasher)
        rows += [(h, number, at) for at, h in enumerate(hashes[0].as_py())]
    return spark.createDataFrame(rows, "hash long, wording int, at int")


def all_runs_of_words(batches):
    """Rows of (doc, n_words, hashes): one for each width, and one with the number of words and a null."""
    hasher, kind = WordHasher(ALPHANUMERIC), pa.list_(pa.int64())
    for batch in batches:
        for first, count in slices(batch.column("text")):
            docs, texts = batch.column("doc").slice(first, count), batch.column("text").slice(first, count)
            for width in (SHORT, LONG):
                hashes, n_words = runs_of_words(texts, width, hasher)
                columns = [docs, pa.nulls(count, pa.int64()), hashes.cast(kind)]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "n_words", "hashes"])
            columns = [docs, pa.array(n_words), pa.array([[None]] * count, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "n_words", "hashes"])


def verified_spans(diagonals: list, n_words: int) -> list[dict]:
    """Spans of one wording in one text, from its diagonals ([offset, places in the wording]).

    ``share`` is the part of the wording's runs of words that the span holds.
    """
    whole = n_words < LEAST_CHANGEABLE
    width, slack = (SHORT, 0) if whole else (LONG, int(SLACK * n_words))
    runs, spans, last = n_words - width + 1, [], None
    for offset, found in sorted(diagonals):
        if last is None or offset - last > slack:
            spans.append((set(), []))
        held, ends = spans[-1]
        held.update(found)
        ends += [offset + min(found), offset + max(found) + width]
        last = offset
    shares = [(min(ends), max(ends), len(held) / runs) for held, ends in spans]
    return [{"start": a, "end": b, "share": s} for a, b, s in shares if s == 1 or not whole]


def license_spans(docs: DataFrame, wordings: list[Wording] = WORDINGS) -> DataFrame:
    """Per document ``doc_id``, ``n_words``, and ``spans`` of (label, base, start, end, share).

    Words are ASCII letters, digits and anything above ASCII; A to Z count as lower case.
    ``start`` and ``end`` number a span's first word and the one after its last. A short
    wording is listed only if it is whole, a long one with any share: from ``LEAST_SHARE`` on it
    counts as found. Null and empty texts have no words and no spans. Repeated rows are
    searched as one and returned as often as they came. Other columns are not read.
    """
    spark, hasher = docs.sparkSession, WordHasher(ALPHANUMERIC)
    sizes = [int(np.diff(hasher.words(pa.array([w.text])).bounds)[0]) for w in wordings]
    known = wording_places(spark, wordings)  # as large as the wordings, which are parameters

    def to_spans(batches):
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("share", pa.float64())]))
        for batch in batches:
            numbers, found = batch.column("wording").to_pylist(), batch.column("diagonals").to_pylist()
            spans = [
                [] if n is None else verified_spans([(d["offset"], d["found"]) for d in rows], sizes[n])
                for n, rows in zip(numbers, found)
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(spans, kind)], [*batch.schema.names[:-1], "spans"])

    doc = F.struct(F.col("doc_id").alias("id"), F.md5("text").alias("text")).alias("doc")
    texts = docs.select(doc, F.col("text"))
    kind = texts.schema["doc"].dataType.simpleString()
    diagonals = (
        texts.mapInArrow(all_runs_of_words, f"doc {kind}, n_words long, hashes array<bigint>")
        .select("doc", "n_words", F.posexplode("hashes").alias("place", "hash"))
        .join(F.broadcast(known), "hash", "left")
        .where("wording is not null or hash is null")
        .groupBy("doc", "wording", (F.col("place") - F.col("at")).alias("offset"))
        .agg(F.max("n_words").alias("n_words"), F.count("n_words").alias("copies"), F.collect_set("at").alias("found"))
    )
    names = F.array(*(F.struct(F.lit(w.label).alias("label"), F.lit(w.base).alias("base")) for w in wordings))
    named = lambda span: F.struct(names[F.col("wording")]["label"].alias("label"), names[F.col("wording")]["base"].alias("base"), "span.*")
    spans = "array<struct<start: bigint, end: bigint, share: double>>"
    return (
        diagonals.groupBy("doc", "wording")
        .agg(
            F.max("n_words").alias("n_words"),
            F.max("copies").alias("copies"),
            F.collect_list(F.struct("offset", "found")).alias("diagonals"),
        )
        .mapInArrow(to_spans, f"doc {kind}, wording int, n_words long, copies long, spans {spans}")
        .select("doc", "n_words", "copies", "wording", F.explode_outer("spans").alias("span"))
        .groupBy("doc")
        .agg(
            F.max("n_words").alias("n_words"),
            F.max("copies").alias("copies"),
            F.sort_array(F.collect_list(F.when(F.col("span").isNotNull(), named(None)))).alias("spans"),
        )
        .select(F.col("doc.id").alias("doc_id"), "n_words", "spans", F.explode(F.sequence(F.lit(1), "copies")))
        .drop("col")
    )


def license_report(docs: DataFrame) -> DataFrame:
    """Per document the licences it names or grants.

    ``n_base``, ``first_word`` and ``last_word`` are the number of places of plain licence names
    and the first and last of them. ``labels`` also has variants and notices. ``score`` is the
    share of a wording that the document holds, for the one it holds most of.
    """
    base = F.filter("spans", lambda span: span["base"])
    starts = F.transform(base, lambda span: span["start"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda span: span["label"]))), ",")
    return license_spans(docs).select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.filter("spans", lambda span: span["share"] >= LEAST_SHARE)).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda span: span["share"])), F.lit(0.0)).alias("score"),
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences of all documents."""
    return license_report(load(spark, data_dir, "documents"))
