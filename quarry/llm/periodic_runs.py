"""Finding and collapsing stretches of words that repeat with a period.

Generated or badly extracted text often says the same words over and over. A run is a
stretch of words in which those one period apart are equal. Texts are read word by word.
Each word's earlier occurrences give the lags at which the text may be repeating; every such
lag is a diagonal, whose match grows with each further word equal to the one a lag before it
and which gives a run when it ends long enough.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.text import slices

LEAST_WORDS = 6
LEAST_PERIODS = 4
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def find_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of ``words``, by start, then period.

    A run has ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods at least, no smaller period,
    and can't be extended. Its words match those a lag before them at three times as many
    places in a row as the lag is long. So one of these, with another match after it, is divisible
    by the largest power of two up to the lag. Only there is a diagonal opened (and followed back
    to its start). A word thus looks back less than twice the largest power of two that divides
    its place: n log n places in all, however often a word occurs.
    """
    latest, earlier, begun, runs = {}, [], {}, []  # begun: first word of each open diagonal's stretch, by lag

    def end(lags, at):
        starts = set()
        for lag in sorted(lags):
            start = begun.pop(lag)
            if start not in starts and at - start >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                runs.append((start, at - start, lag))
            starts.add(start)  # the same stretch has this smaller period

    for at, (word, following) in enumerate(zip(words, [*words[1:], None])):
        if begun:
            over = [lag for lag in begun if words[at - lag] != word]
            if over:
                end(over, at)
        place = latest.get(word, -1)
        earlier.append(place)
        latest[word] = at
        least = max(0, at - 2 * (at & -at) + 1)
        if place < least:
            continue
        longest, shorter = 0, sorted(begun, reverse=True)
        while place >= least:
            lag = at - place
            while shorter and shorter[-1] < lag:
                known = shorter.pop()
                longest = max(longest, at - begun[known] - known + 1)
            # A shorter diagonal that has matched for over a lag makes this one its multiple.
            if words[place + 1] == following and lag not in begun and longest <= lag:
                first = place
                while first and words[first - 1] == words[first - 1 + lag]:
                    first -= 1
                begun[lag] = first
                longest = max(longest, place - first + 1)
            place = earlier[place]
    end(list(begun), len(words))
    return sorted(runs)


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """``words`` without those that any run holds after its first period."""
    kept, at = [], 0
    for start, last in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:start]
        at = max(at, last)
    return kept + words[at:]


def collapsed_rows(batches):
    for batch in batches:
        texts = batch.column("text")
        for first, count in slices(texts):
            runs, collapsed = [], []
            for text in texts.slice(first, count).to_pylist():
                words = (text or "").encode().split()  # at ASCII white space only
                found = find_runs(words)
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                collapsed.append(b" ".join(collapse(words, found)).decode())
            part = batch.column("row").slice(first, count)
            yield pa.RecordBatch.from_arrays([part, pa.array(runs, RUNS), pa.array(collapsed, pa.string())], ["row", "runs", "collapsed"])


def with_periodic_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs`` (array of start, length, period) and ``collapsed``, the text without repeats.

    Words are whatever ASCII white space separates, numbered from 0; ``collapsed`` joins the
    kept ones by one space. A null or empty text has no runs and an empty ``collapsed``. Every
    row has its own result, so repeated rows stay. Columns of these two names are replaced and all others kept.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("runs", "collapsed")]
    rows = docs.select(F.struct(*kept).alias("row"), F.col("text"))
    kind = rows.schema["row"].dataType.simpleString()
    found = "array<struct<start: bigint, length: bigint, period: bigint>>"
    return rows.mapInArrow(collapsed_rows, f"row {kind}, runs {found}, collapsed string").select("row.*", "runs", "collapsed")


def most_repeated(runs: Column) -> Column:
    """The run with the most periods; among equals the first. Null if there is none."""
    more = lambda run, best: run["length"] * best["period"] > best["length"] * run["period"]
    return F.reduce(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of its runs, the most repeated one, and digests to compare results by."""
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    lines = F.transform("runs", lambda run: F.concat(line(run), F.lit("\n")))
    found = with_periodic_runs(docs.select("doc_id", "text")).withColumn("most", most_repeated(F.col("runs")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
