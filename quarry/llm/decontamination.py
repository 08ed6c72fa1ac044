"""Finding benchmark text in documents with suffix arrays.

A task takes a shard of documents at a time and sorts the suffixes of their word
sequences. Every run of benchmark words is then looked up by binary search, which gives
all its occurrences at once. Only suffixes that begin with two words that some benchmark
item holds in that order are sorted: no other can begin an occurrence.

The benchmark travels to the tasks in blocks of bounded size. Each block is one more
pass over the rows in the same task, so documents are never shuffled or joined.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import ALPHANUMERIC, WordHasher, slices
from quarry.sources.tables import load

WINDOW = 10
BLOCK_BYTES = 16 << 20
SHARD_BYTES = 2 << 20


class Windows(NamedTuple):
    """The distinct word windows of a block of benchmark items, ready to be searched for."""

    width: int
    vocabulary: np.ndarray  # word hashes in order; a word's number is its place, from 1
    openings: np.ndarray  # first two numbers of every window, as one value
    keys: np.ndarray  # windows as fixed-size byte strings
    lengths: np.ndarray
    owners: np.ndarray  # items that hold each window, one after another
    owner_bounds: np.ndarray
    names: list  # item ids as text


def numbers_to_keys(numbers: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort like the rows."""
    return np.ascontiguousarray(numbers, ">u4").view(f"S{4 * numbers.shape[1]}").ravel()


def gather(numbers: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """``width`` numbers from each start, 0 from its end on."""
    at = starts[:, None] + np.arange(width)
    return np.where(at < ends[:, None], numbers[np.minimum(at, max(len(numbers) - 1, 0))], 0)


def item_windows(items: list[tuple], width: int) -> Windows:
    """Windows of (id, text) items; an item of fewer words is one window, none has none."""
    words = WordHasher(ALPHANUMERIC).words(pa.array([text for _, text in items], pa.string()))
    vocabulary = np.unique(words.hashes)
    numbers = (np.searchsorted(vocabulary, words.hashes) + 1).astype(np.uint32)
    counts = np.diff(words.bounds)
    rows = words.rows()
    position = np.arange(len(numbers))
    ends = words.bounds[1:][rows]
    full = (position + width <= ends) | ((counts[rows] < width) & (position == words.bounds[:-1][rows]))
    starts, ends, rows = position[full], ends[full], rows[full]
    table = gather(numbers, starts, ends, width)
    keys, inverse = np.unique(numbers_to_keys(table), return_inverse=True)
    pairs = np.unique(np.stack([inverse.ravel(), rows], 1), axis=0)
    first = np.zeros(len(keys), np.int64)
    first[inverse.ravel()] = np.arange(len(starts))
    return Windows(
        width,
        vocabulary,
        np.unique(table[:, 0].astype(np.uint64) << np.uint64(32) | table[:, min(1, width - 1)]),
        keys,
        np.minimum(ends - starts, width)[first],
        pairs[:, 1],
        np.searchsorted(pairs[:, 0], np.arange(len(keys) + 1)),
        [None if name is None else str(name) for name, _ in items],
    )


def occurrences(words, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """(window, position) of every occurrence of a window in a shard's rows."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(words.hashes) or not len(windows.keys):
        return none
    at = np.minimum(np.searchsorted(windows.vocabulary, words.hashes), len(windows.vocabulary) - 1)
    numbers = np.where(windows.vocabulary[at] == words.hashes, at + 1, 0).astype(np.uint32)
    ends = words.bounds[1:][words.rows()]
    following = np.append(numbers[1:], np.uint32(0))
    following[np.arange(len(numbers)) + 1 == ends] = 0
    known = np.flatnonzero(numbers)
    opening = numbers[known].astype(np.uint64) << np.uint64(32) | following[known]
    alone = numbers[known].astype(np.uint64) << np.uint64(32)  # windows of one word
    fits = np.zeros(len(known), bool)
    for value in (opening, alone):
        near = np.minimum(np.searchsorted(windows.openings, value), len(windows.openings) - 1)
        fits |= windows.openings[near] == value
    starts = known[fits]
    if not len(starts):
        return none
    suffixes = numbers_to_keys(gather(numbers, starts, ends[starts], windows.width))
    order = np.argsort(suffixes, kind="stable")
    suffixes = suffixes[order]
    low = np.searchsorted(suffixes, windows.keys, "left")
    high = np.searchsorted(suffixes, windows.keys, "right")
    for k in np.flatnonzero(windows.lengths < windows.width):  # any suffix with that beginning
        beginning = np.frombuffer(windows.keys[k].ljust(4 * windows.width, b"\0"), np.uint8).copy()
        beginning[4 * windows.lengths[k] :] = 255
        high[k] = np.searchsorted(suffixes, beginning.tobytes(), "right")
    found = np.repeat(np.arange(len(low)), high - low)
    rank = np.arange(len(found)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
    return found, starts[order[low[found] + rank]]


def mark_block(block: list[tuple], width: int, text_col: str):
    """A task function that adds one block's hits to the rows' ``_hit`` and ``_items``."""

    def mark(batches):
        windows, hasher = item_windows(block, width), WordHasher(ALPHANUMERIC)
        for batch in batches:
            for first, count in slices(batch.column(text_col), SHARD_BYTES):
                part = batch.slice(first, count)
                words = hasher.words(part.column(text_col))
                found, position = occurrences(words, windows)
                change = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(change, position, 1)
                np.add.at(change, position + windows.lengths[found], -1)
                hit = np.cumsum(change)[:-1] > 0
                each = windows.owner_bounds[found + 1] - windows.owner_bounds[found]
                rank = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
                owner = windows.owners[np.repeat(windows.owner_bounds[found], each) + rank]
                row = np.repeat(words.rows()[position], each)
                items = [list(x) for x in part.column("_items").to_pylist()]
                for r, o in np.unique(np.stack([row, owner], 1), axis=0).tolist():
                    if windows.names[o] is not None:
                        items[r].append(windows.names[o])
                bits = []
                earlier = part.column("_hit").to_pylist()
                for r in range(count):
                    own = np.packbits(hit[words.bounds[r] : words.bounds[r + 1]])
                    if earlier[r]:
                        own = own | np.frombuffer(earlier[r], np.uint8)
                    bits.append(own.tobytes() if own.any() else b"")
                yield replace(
                    part,
                    _hit=pa.array(bits, pa.binary()),
                    _items=pa.array(items, pa.list_(pa.string())),
                    _words=pa.array(np.diff(words.bounds)),
                )

    return mark


def replace(batch: pa.RecordBatch, **columns) -> pa.RecordBatch:
    arrays = {name: columns.get(name, batch.column(k)) for k, name in enumerate(batch.schema.names)}
    return pa.RecordBatch.from_arrays(list(arrays.values()), list(arrays))


def blocks(items: DataFrame, id_col: str, text_col: str, most: int = BLOCK_BYTES):
    """The benchmark's rows, in lists of at most ``most`` bytes of text each."""
    block, size = [], 0
    for row in items.select(id_col, text_col).toLocalIterator():
        if row[1]:
            block.append((row[0], row[1]))
            size += len(row[1])
            if size >= most:
                yield block
                block, size = [], 0
    yield block


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", width: int = WINDOW) -> DataFrame:
    """``docs`` with what they share with the benchmark's (item_id, text) rows.

    ``n_words`` counts a text's words, ``n_hit`` those inside any run of ``width`` words
    that an item holds too, and ``items`` names these items in order, without repeats.
    Words are letters, digits and all characters above ASCII; case is ignored for A to Z.
    An item of fewer words counts as one run. Null and empty texts have no words.
    """
    inner = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col)).alias("_row")
    rows = docs.select(
        inner,
        F.col(text_col).alias("_text"),
        F.lit(None).cast("binary").alias("_hit"),
        F.expr("cast(array() as array<string>)").alias("_items"),
        F.lit(0).cast("long").alias("_words"),
    )
    for block in blocks(benchmark, "item_id", "text"):
        rows = rows.mapInArrow(mark_block(block, width, "_text"), rows.schema)
    return rows.withColumn("_n", count_bits(F.col("_hit"))).select(
        "_row.*",
        F.col("_text").alias(text_col),
        F.col("_words").alias("n_words"),
        F.col("_n").alias("n_hit"),
        F.array_sort(F.array_distinct("_items")).alias("items"),
    )


def count_bits(binary):
    """How many bits of a binary column are set."""
    nibbles = F.translate(F.hex(binary), "0", "")
    total = F.lit(0)
    for bits in (1, 2, 3, 4):
        digits = "".join(f"{d:X}" for d in range(16) if bin(d).count("1") == bits)
        kept = F.length(nibbles) - F.length(F.translate(nibbles, digits, ""))
        total = total + bits * kept
    return F.coalesce(total, F.lit(0)).cast("long")


def decontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no run of words with the benchmark, columns unchanged."""
    columns = [F.col(f"row.`{c}`").alias(c) for c in docs.columns]
    inner = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    return benchmark_hits(docs.select(inner, "text"), benchmark).where("n_hit = 0").select(*columns)


def find_benchmark_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its words, those that occur in benchmark items, and these items."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return benchmark_hits(docs, load(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
