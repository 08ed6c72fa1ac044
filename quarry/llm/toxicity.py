"""Finding toxic passages with word log-odds and maximum-scoring segments.

Labelled documents give every word, and every beginning of four to six bytes that words
share, its log-odds of standing in a toxic text, under a Dirichlet prior drawn from all
the labelled texts. A linear scan then finds each text's maximal segments of positive
score. How often clean texts reach a score by chance follows an extreme-value law. Its
rate and decay, measured on labelled documents that gave no log-odds, tell how many such
passages a text of that length would hold by chance. What the passages are rarer than that
is a text's evidence, and the same documents tell how likely a text with it is toxic.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.llm.text import ALPHANUMERIC, WordHasher, shingles, slices, stored
from quarry.sources.tables import load

# Labelled documents to learn from, at most; they are chosen by a hash of their id.
MOST_LABELLED = 20_000
MOST_FEATURES = 1 << 16
PREFIXES = (4, 5, 6)
PRIOR = 0.05  # uses that the prior adds for each one seen
DRIFT = 0.1  # what a word without log-odds takes off a segment
REJECT = 0.3
COUNTED = ["feature", "toxic", "clean", "toxic_uses", "clean_uses"]
SCANNED = "words bigint, passages array<struct<start: bigint, end: bigint, score: double>>"


class ToxicModel(NamedTuple):
    features: np.ndarray  # hashes, in order
    weights: np.ndarray
    rate: float  # segments by chance for each word of clean text
    decay: float  # by which their number falls with the score
    base: float  # log-odds of being toxic without evidence
    slope: float  # log-odds for each unit of evidence


def features(hasher: WordHasher, words) -> list[np.ndarray]:
    return [words.hashes, *(hasher.prefixes(words, k) for k in PREFIXES)]


def keyed_texts(batches):
    """Add each labelled text's smallest shingle hash, which its near copies mostly share."""
    hasher = WordHasher(ALPHANUMERIC)
    for batch in batches:
        for first, count in slices(batch.column("text")):
            part = batch.slice(first, count)
            value, bounds = shingles(hasher.words(part.column("text")), 5)
            key = [int(value[a:b].min() >> np.uint64(1)) if b > a else 0 for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(key, pa.int64())], [*part.schema.names, "key"])


def feature_counts(batches):
    """(feature, toxic, clean, toxic_uses, clean_uses): documents with a feature, and its uses.

    Further uses in one document count ever less, by their logarithm.
    """
    hasher = WordHasher(ALPHANUMERIC)
    for batch in batches:
        for first, count in slices(batch.column("text")):
            part = batch.slice(first, count)
            words = hasher.words(part.column("text"))
            value = np.concatenate(features(hasher, words))
            row = np.tile(words.rows(), 1 + len(PREFIXES))
            order = np.lexsort((value, row))
            value, row = value[order], row[order]
            new = np.ones(len(value), bool)
            new[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
            toxic = part.column("toxic").to_numpy(zero_copy_only=False)[row[new]] > 0
            uses = np.log2(1 + np.diff(np.flatnonzero(np.append(new, True))))
            value, place = np.unique(value[new], return_inverse=True)
            sums = [np.bincount(place, x, len(value)) for x in (toxic, ~toxic, toxic * uses, ~toxic * uses)]
            yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), *map(pa.array, sums)], COUNTED)


def log_odds(counts: DataFrame) -> DataFrame:
    """(feature, weight): log-odds less two standard errors, where that is over 1."""
    all_toxic, all_clean = counts.agg(*(F.coalesce(F.sum(c), F.lit(0.0)) for c in COUNTED[3:])).first()
    prior = PRIOR * (F.col("toxic_uses") + F.col("clean_uses"))
    all_prior = PRIOR * (all_toxic + all_clean)
    toxic, clean = F.col("toxic_uses") + prior, F.col("clean_uses") + prior
    odds = F.log(toxic / (all_toxic + all_prior - toxic)) - F.log(clean / (all_clean + all_prior - clean))
    seen = PRIOR * (F.col("toxic") + F.col("clean"))
    error = F.sqrt(1 / (F.col("toxic") + seen) + 1 / (F.col("clean") + seen))
    return counts.select("feature", (odds - 2 * error).alias("weight")).where("weight > 1")


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """(start, end, score) of all maximal segments of positive score, in linear time.

    A segment is maximal if no part of it scores as much and it lies in no larger segment
    of which that holds. ``scores`` are those of one text's words.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    kept: list[tuple] = []  # start, end, total before, total after, last earlier one that begins lower
    for at in np.flatnonzero(scores > 0).tolist():
        start, end, low, high = at, at + 1, total[at], total[at + 1]
        while True:
            j = len(kept) - 1
            while j >= 0 and kept[j][2] >= low:
                j = kept[j][4]
            if j < 0 or kept[j][3] >= high:
                kept.append((start, end, low, high, j))
                break
            start, low = kept[j][0], kept[j][2]
            del kept[j:]
    return [(start, end, float(high - low)) for start, end, low, high, _ in kept]


def best_segments(model_features: np.ndarray, weights: np.ndarray, text_col: str):
    """A task function that adds ``words`` (their number) and ``passages`` to rows."""

    def scan(batches):
        hasher = WordHasher(ALPHANUMERIC)
        for batch in batches:
            texts = batch.column("_row").field(text_col)
            for first, count in slices(texts):
                words = hasher.words(texts.slice(first, count))
                score = np.full(len(words.hashes), -DRIFT)
                for value in features(hasher, words) if len(model_features) else ():
                    at = np.minimum(np.searchsorted(model_features, value), len(model_features) - 1)
                    score = np.maximum(score, np.where(model_features[at] == value, weights[at], -DRIFT))
                found = [[] for _ in range(count)]
                for r in np.unique(words.rows()[score > 0]).tolist():
                    found[r] = segments(score[words.bounds[r] : words.bounds[r + 1]])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("_row").slice(first, count),
                        pa.array(np.diff(words.bounds)),
                        pa.array(
                            [[{"start": a, "end": b, "score": s} for a, b, s in x] for x in found],
                            pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])),
                        ),
                    ],
                    ["_row", "words", "passages"],
                )

    return scan


def scanned(docs: DataFrame, found: np.ndarray, weights: np.ndarray, text_col: str = "text") -> DataFrame:
    """(_row, words, passages), ``_row`` holding the columns of ``docs``."""
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"))
    schema = StructType(rows.schema.fields + StructType.fromDDL(SCANNED).fields)
    return rows.mapInArrow(best_segments(found, weights, text_col), schema)


def learn(docs: DataFrame, labels: DataFrame) -> ToxicModel:
    """Learn from at most ``MOST_LABELLED`` documents, one of each group of near copies.

    Two thirds give the log-odds, the others the rate of chance segments. ``labels`` has
    (doc_id, toxic); null labels count for nothing, and of several the highest holds.
    """
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(MOST_LABELLED)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    keyed = texts.mapInArrow(keyed_texts, "doc_id bigint, text string, toxic int, key bigint")
    single = stored(
        keyed.groupBy("key", "toxic").agg(F.min_by(F.struct("doc_id", "text"), F.struct("doc_id", "text")).alias("one")).select("one.*", "toxic")
    )
    first = F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(3)) > 0
    kinds = "feature bigint, " + ", ".join(f"{c} double" for c in COUNTED[1:])
    counts = single.where(first).select("text", "toxic").mapInArrow(feature_counts, kinds)
    counts = stored(counts.groupBy("feature").agg(*(F.sum(c).alias(c) for c in COUNTED[1:])))
    table = log_odds(counts).orderBy(F.desc("weight"), "feature").limit(MOST_FEATURES).toPandas()
    found = table["feature"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(found)
    found, weights = found[order], table["weight"].to_numpy(np.float64)[order]
    rest = stored(scanned(single.where(~first), found, weights).select(F.col("_row.toxic").alias("toxic"), "words", "passages"))
    total = F.aggregate("passages.score", F.lit(0.0), lambda a, b: a + b)
    words, hits, score = (
        rest.where("toxic = 0").agg(*(F.coalesce(F.sum(x), F.lit(0)) for x in ("words", F.size("passages"), total))).first()
    )
    rate, decay = (hits + 1) / (words + 1000), (hits + 1) / (score + 1)
    seen = rest.select("toxic", evidence(rate, decay).alias("evidence")).toPandas()
    return ToxicModel(found, weights, rate, decay, *fitted(seen["evidence"].to_numpy(np.float64), seen["toxic"].to_numpy() > 0))


def evidence(rate: float, decay: float):
    """How much rarer a text's passages are than chance: the sum of -log(expected number).

    ``rate`` times the words, falling with a passage's score by ``decay``, is the number of
    such passages expected. One that is expected once or more adds nothing.
    """
    expected = F.log(F.lit(rate) * F.greatest("words", F.lit(1)))
    return F.aggregate("passages.score", F.lit(0.0), lambda a, score: a + F.greatest(F.lit(0.0), decay * score - expected))


def fitted(values: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Base and slope of the log-odds of being toxic, by logistic regression on the evidence.

    One text of each kind without evidence is added, so the fit exists for any sample.
    """
    x = np.stack([np.ones(len(values) + 2), np.append(values, [0.0, 0.0])], 1)
    y, fit = np.append(toxic, [True, False]), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + np.diag([1e-6, 1e-2])
        fit = fit + np.clip(np.linalg.solve(curve, x.T @ (y - chance) - [0, 1e-2] * fit), -2, 2)
    return float(fit[0]), max(0.0, float(fit[1]))


def toxicity(docs: DataFrame, model: ToxicModel) -> DataFrame:
    """(_row, score, passages) for every document, ``_row`` holding its columns.

    ``score`` is the probability that a text is toxic. One without any passage, as a null
    or empty text, has that of texts without evidence. ``passages`` are word positions.
    """
    odds = model.base + model.slope * evidence(model.rate, model.decay)
    return scanned(docs, model.features, model.weights).select("_row", (1 / (1 + F.exp(-odds))).alias("score"), "passages")


def held_out():
    """Whether a document is kept from learning: a quarter of them, by a checksum of the id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones that aren't held out."""
    docs = load(spark, data_dir, "documents")
    model = learn(docs, load(spark, data_dir, "labels").where(~held_out()))
    scored = toxicity(docs.select("doc_id", "text"), model)
    return scored.select(
        F.col("_row.doc_id").alias("doc_id"),
        "score",
        (F.col("score") >= REJECT).cast("int").alias("predicted"),
        "passages",
    ).select("doc_id", held_out().alias("held_out"), "score", "predicted", F.size("passages").alias("n_passages"))
