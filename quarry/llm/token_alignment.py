"""Aligning the tokens of two tokenizers, over a whole corpus.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, all tokens
since the last such place form a group, so a group holds the same text in both vocabularies.

A range of bytes yields a fragment: an open prefix, whose group may have begun before the
range, closed groups, and an open suffix. Joining fragments is associative. So a very long text is
cut into parts that are tokenized in different tasks, and their fragments are joined as a tree.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import slices
from quarry.session import work_path
from quarry.sources.tables import broadcast_if_small, load

# Longer texts (in characters) are cut into parts of about this size.
PART_CHARS = 1 << 16
# Fragments that a task joins to one in each round.
JOINED = 8
# A task remembers the groups of this many pieces of text, then starts anew.
REMEMBERED = 1 << 19

# How the byte-level tokenizer splits a text before it merges bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# No token of either kind crosses into a single space before a visible character.
PIECE_START = re.compile(r"(?<! )(?= \S)")
BLANK_AFTER_SPACE = re.compile(r" (?:\s|\Z)")

FRAGMENT = (
    "struct<cut: boolean, head_a: array<int>, head_b: array<int>, tail_a: array<int>, tail_b: array<int>,"
    " n_a: bigint, n_b: bigint, n_groups: bigint, groups: string, links: array<struct<a: int, b: int, n: int>>>"
)
LINKS = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int32())]))
IDS = pa.list_(pa.int32())
FRAGMENT_TYPE = pa.struct(
    [("cut", pa.bool_()), *((name, IDS) for name in ("head_a", "head_b", "tail_a", "tail_b"))]
    + [("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups", pa.string()), ("links", LINKS)]
)


class Fragment(NamedTuple):
    """The aligned tokens of a range of bytes.

    ``cut`` tells whether the range has a place where tokens of both kinds end. Without one,
    all tokens are in the head. ``groups`` is the text of the closed groups, such as
    ``1,2|7;3|8,9``, and ``links`` has the number of their pairs (id of A, id of B).
    """

    cut: bool = False
    head_a: list = []
    head_b: list = []
    tail_a: list = []
    tail_b: list = []
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    groups: str = ""
    links: dict = {}


# Joined to the left of a whole text's fragment, it closes the first group.
START = Fragment(cut=True)


def closed(groups: list[tuple[list, list]]) -> dict:
    text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
    return {"n_groups": len(groups), "groups": text, "links": Counter((x, y) for a, b in groups for x in a for y in b)}


def join(left: Fragment | None, right: Fragment | None) -> Fragment | None:
    """The fragment of two ranges side by side. ``None`` stands for bytes that can't be aligned."""
    if left is None or right is None:
        return None
    total = {"n_a": left.n_a + right.n_a, "n_b": left.n_b + right.n_b}
    if not left.cut:
        return right._replace(head_a=left.head_a + right.head_a, head_b=left.head_b + right.head_b, **total)
    a, b = left.tail_a + right.head_a, left.tail_b + right.head_b
    if not right.cut:
        return left._replace(tail_a=a, tail_b=b, **total)
    middle = closed([(a, b)] if a or b else [])
    return right._replace(
        head_a=left.head_a,
        head_b=left.head_b,
        n_groups=left.n_groups + middle["n_groups"] + right.n_groups,
        groups=";".join(filter(None, [left.groups, middle["groups"], right.groups])),
        links=Counter(left.links) + middle["links"] + Counter(right.links),
        **total,
    )


def fragment(a: list, b: list, a_ends: list, b_ends: list) -> Fragment:
    """The fragment of the tokens that end in one range of bytes."""
    groups, first_a, first_b = [], 0, 0
    for end in sorted({*a_ends} & {*b_ends}):
        last_a, last_b = a_ends.index(end, first_a) + 1, b_ends.index(end, first_b) + 1
        groups.append((a[first_a:last_a], b[first_b:last_b]))
        first_a, first_b = last_a, last_b
    tail, total = (a[first_a:], b[first_b:]), {"n_a": len(a), "n_b": len(b)}
    if not groups:
        return Fragment(False, *tail, **total)
    return Fragment(True, *groups[0], *tail, **total, **closed(groups[1:]))


class Tokenizers:
    """Both tokenizers, with the bytes of every token."""

    def __init__(self, bpe_json: bytes, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        model = json.loads(bpe_json)
        vocabulary, merges = model["model"]["vocab"], model["model"]["merges"]
        # The byte-level alphabet: printable characters stand for their bytes, those from 256 on for the rest.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [byte for byte in range(256) if byte not in printable]
        byte_of = {chr(x): x for x in printable} | {chr(256 + k): byte for k, byte in enumerate(others)}
        special = {token["content"] for token in model["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in entry): i for entry, i in vocabulary.items() if entry not in special}
        merged = ("".join(m.split(" ") if isinstance(m, str) else m) for m in merges)
        self.b = SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if (
            model["pre_tokenizer"]["type"] != "ByteLevel"
            or any(vocabulary[entry] != 256 + k for k, entry in enumerate(merged))
            or any(re.search("[^▁]▁", piece) for piece in pieces)
        ):
            raise ValueError("needs byte-level ids in merge order, and pieces that don't cross into a space")
        self.encode_a = Encoding("a", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = [len(entry) for entry in ranks]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.b_sizes = np.array([len(entry) for entry in self.b_bytes])

    def encode(self, texts: list[str]) -> tuple[list, list]:
        """Ids of A and B for texts that begin with a space; B has none where it changes the text."""
        a, b = [self.encode_a(text) for text in texts], self.b.encode([text[1:] for text in texts], num_threads=1)
        return a, [ids if b"".join([self.b_bytes[i] for i in ids]) == text.encode() else None for text, ids in zip(texts, b)]

    def fragment(self, text: str) -> Fragment | None:
        (a,), (b,) = self.encode([text])
        return None if b is None else fragment(a, b, np.cumsum(self.a_sizes[a]).tolist(), np.cumsum(self.b_sizes[b]).tolist())


def pieces_of(text: str) -> list[str]:
    """``text``, which begins with a space, cut wherever no token can cross."""
    if BLANK_AFTER_SPACE.search(text):
        return [piece for piece in PIECE_START.split(text) if piece]
    return [" " + word for word in text.split(" ")[1:]]


def lists(values, sizes) -> pa.Array:
    """``values`` as lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), values)


class Aligner:
    """Aligns many texts at once. They are made of pieces, and equal pieces are tokenized once."""

    def __init__(self, tokenizers: Tokenizers):
        self.tokenizers = tokenizers
        self.forget()

    def forget(self) -> None:
        self.known = {}  # numbers of pieces; 0 is one that can't be aligned
        self.texts = pa.array([None], pa.string())
        self.totals = np.zeros((1, 3), np.int64)
        self.links, self.bounds = np.zeros(0, np.int64), np.zeros(2, np.int64)  # of all pieces, end to end

    def learn(self, pieces: set) -> None:
        if len(self.known) > REMEMBERED:
            self.forget()
        new = [piece for piece in pieces if piece not in self.known]
        found = [(piece, a, b) for piece, a, b in zip(new, *self.tokenizers.encode(new)) if b is not None]
        self.known |= dict.fromkeys(new, 0)
        if not found:
            return
        self.known |= {piece: k for k, (piece, _, _) in enumerate(found, len(self.texts))}
        n_a, n_b = (np.array([len(row[side]) for row in found]) for side in (1, 2))
        a, b = (np.array([i for row in found for i in row[side]], np.int64) for side in (1, 2))
        a_ends, b_ends = np.cumsum(self.tokenizers.a_sizes[a]), np.cumsum(self.tokenizers.b_sizes[b])
        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group = np.searchsorted(common, a_ends)
        in_a, in_b = np.bincount(a_group), np.bincount(np.searchsorted(common, b_ends))
        n_groups = np.diff(np.searchsorted(common, a_ends[np.cumsum(n_a) - 1], "right"), prepend=0)

        ids = [pc.binary_join(lists(pa.array(x).cast(pa.string()), sizes), ",") for x, sizes in ((a, in_a), (b, in_b))]
        texts = pc.binary_join(lists(pc.binary_join_element_wise(*ids, "|"), n_groups), ";")
        times = in_b[a_group]
        b_place = np.arange(times.sum()) + np.repeat((np.cumsum(in_b) - in_b)[a_group] - np.cumsum(times) + times, times)
        links = np.repeat(a, times) * len(self.tokenizers.b_sizes) + b[b_place]
        ends = np.cumsum(times)[np.cumsum(n_a) - 1]

        self.texts = pa.concat_arrays([self.texts, texts])
        self.totals = np.concatenate([self.totals, np.stack([n_a, n_b, n_groups], 1)])
        self.links, self.bounds = np.concatenate([self.links, links]), np.concatenate([self.bounds, self.bounds[-1] + ends])

    def align(self, texts: list[str | None]) -> pa.Array:
        """One closed fragment for each text; null if a text has no tokens."""
        cut = [pieces_of(text) if text else [] for text in texts]
        self.learn(set().union(*cut))
        sizes = np.array([len(pieces) for pieces in cut])
        pieces = np.array([self.known[piece] for pieces in cut for piece in pieces], np.int64)
        rows = np.repeat(np.arange(len(texts)), sizes)
        groups = pc.binary_join(lists(self.texts.take(pa.array(pieces)), sizes), ";")  # null if any piece is
        totals = [pa.array(np.bincount(rows, column[pieces], len(texts)).astype(np.int64)) for column in self.totals.T]
        none = pa.array([[]] * len(texts), IDS)
        columns = [pa.array([True] * len(texts)), none, none, none, none, *totals, groups, self._links(rows, pieces, len(texts))]
        without = pc.or_(pc.is_null(groups), pa.array(sizes == 0))
        return pa.StructArray.from_arrays(columns, fields=list(FRAGMENT_TYPE), mask=without)

    def _links(self, rows, pieces, n_rows) -> pa.Array:
        """Each row's distinct pairs of ids with their numbers."""
        wide = len(self.texts)
        both, times = np.unique(rows * wide + pieces, return_counts=True)
        rows, pieces = both // wide, both % wide
        sizes = np.diff(self.bounds)[pieces]
        at = np.arange(sizes.sum()) + np.repeat(self.bounds[pieces] - np.cumsum(sizes) + sizes, sizes)
        b_size = len(self.tokenizers.b_sizes)
        wide = len(self.tokenizers.a_sizes) * b_size
        both, place = np.unique(np.repeat(rows, sizes) * wide + self.links[at], return_inverse=True)
        counts = np.bincount(place, np.repeat(times, sizes), len(both))
        values = [pa.array(x.astype(np.int32)) for x in (both % wide // b_size, both % b_size, counts)]
        starts = np.searchsorted(both // wide, np.arange(n_rows + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(starts), pa.StructArray.from_arrays(values, fields=list(LINKS.value_type)))


def to_row(found: Fragment | None) -> dict | None:
    return found and found._asdict() | {"links": [{"a": a, "b": b, "n": n} for (a, b), n in found.links.items()]}


def from_row(row: dict | None) -> Fragment | None:
    return row and Fragment(**(row | {"links": {(x["a"], x["b"]): x["n"] for x in row["links"]}}))


def joined(batches):
    """Rows of (doc, copies, part, parts), each with neighbouring fragments in order, joined to one."""
    for batch in batches:
        wholes = []
        for parts in batch.column("parts").to_pylist():
            whole = from_row(parts[0]["fragment"])
            for part in parts[1:]:
                whole = join(whole, from_row(part["fragment"]))
            wholes.append(to_row(whole))
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(wholes, FRAGMENT_TYPE)], [*batch.schema.names[:-1], "fragment"])


def parts_of(batches):
    """Long texts cut into parts: (doc, copies, part, text); the first begins with an added space."""
    for batch in batches:
        for row, text in enumerate(batch.column("text")):
            text, at, cuts = " " + text.as_py(), 0, [0]
            while found := PIECE_START.search(text, at + PART_CHARS):
                at = found.start()
                cuts.append(at)
            parts = [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]
            same = [batch.column(name).take(pa.array([row] * len(parts))) for name in ("doc", "copies")]
            yield pa.RecordBatch.from_arrays([*same, pa.array(range(len(parts)), pa.int64()), pa.array(parts)], ["doc", "copies", "part", "text"])


def aligned_tokens(docs: DataFrame, bpe_json: bytes, piece_model: bytes) -> DataFrame:
    """The aligned tokens of every text: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``groups``, ``links``.

    A is a byte-level tokenizer (the content of its JSON file), which gets a space before the
    text; B is a SentencePiece model, which adds that space itself. ``groups`` lists the ids of
    both in order, as ``a1,a2|b1;a3|b2,b3``. ``links`` has each pair of ids in one group, and how
    often. Null and empty texts, and those that a tokenizer changes, have no tokens: 0, '' and no
    links. Repeated rows stay, and other columns are not read.
    """

    def align_short(batches):
        aligner = Aligner(Tokenizers(bpe_json, piece_model))
        for batch in batches:
            for first, count in slices(batch.column("text")):
                rows = batch.slice(first, count)
                yield pa.RecordBatch.from_arrays([rows.column(0), aligner.align(rows.column(1).to_pylist())], ["doc_id", "fragment"])

    def align_parts(batches):
        tokenizers = Tokenizers(bpe_json, piece_model)
        for batch in batches:
            for row in range(len(batch)):
                part = batch.slice(row, 1)
                found = tokenizers.fragment(part.column("text")[0].as_py())
                if part.column("part")[0].as_py() == 0:
                    found = join(START, found)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array([to_row(found)], FRAGMENT_TYPE)], [*part.schema.names[:-1], "fragment"])

    is_long = F.coalesce(F.length("text") > PART_CHARS, F.lit(False))
    key = docs.schema["doc_id"].dataType.simpleString()
    spaced = F.when(F.length("text") > 0, F.concat(F.lit(" "), "text")).alias("text")
    short = docs.where(~is_long).select("doc_id", spaced).mapInArrow(align_short, f"doc_id {key}, fragment {FRAGMENT}")

    doc = F.struct(F.col("doc_id").alias("id"), F.md5("text").alias("text")).alias("doc")
    long = docs.where(is_long).groupBy(doc).agg(F.count(F.lit(1)).alias("copies"), F.first("text").alias("text"))
    columns = f"doc struct<id: {key}, text: string>, copies bigint, part bigint"
    parts = long.mapInArrow(parts_of, f"{columns}, text string").repartition("doc", "part").mapInArrow(align_parts, f"{columns}, fragment {FRAGMENT}")
    most = docs.agg(F.max(F.length("text"))).first()[0] or 0
    left = most // PART_CHARS + 1
    while left > 1:
        near = F.expr(f"part div {JOINED}").alias("part")
        together = F.sort_array(F.collect_list(F.struct("part", "fragment"))).alias("parts")
        parts = parts.groupBy("doc", "copies", near).agg(together).mapInArrow(joined, f"{columns}, fragment {FRAGMENT}")
        left = -(-left // JOINED)
    whole = parts.select(F.col("doc.id").alias("doc_id"), "fragment", F.explode(F.sequence(F.lit(1), "copies"))).drop("col")

    total = lambda name: F.coalesce(f"fragment.{name}", F.lit(0)).alias(name)
    return short.unionByName(whole).select(
        "doc_id",
        *map(total, ("n_a", "n_b", "n_groups")),
        F.coalesce("fragment.groups", F.lit("")).alias("groups"),
        F.coalesce("fragment.links", F.array()).alias("links"),
    )


def link_report(docs: DataFrame, bpe_json: bytes, piece_model: bytes) -> DataFrame:
    """Per document its alignment in figures, its links weighed by how many documents have them.

    ``count_sum`` adds up these numbers of documents over all links; ``n_best`` counts the links to
    the id of B that most documents link to the same id of A.
    """
    spark = docs.sparkSession
    path = work_path(spark, "aligned-tokens")
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    found = aligned_tokens(docs, bpe_json, piece_model)
    found.select(F.monotonically_increasing_id().alias("row"), "*", digest).drop("groups").write.parquet(path)
    stored = spark.read.parquet(path)

    counts = stored.select(F.inline("links")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("docs")).checkpoint()
    most = counts.groupBy("a").agg(F.max("docs").alias("most"))
    ranked = counts.join(most, "a").select("a", "b", "docs", (F.col("docs") == F.col("most")).alias("best"))
    sums = (
        stored.select("row", F.inline("links"))
        .join(broadcast_if_small(ranked), ["a", "b"])
        .groupBy("row")
        .agg(
            F.sum("n").alias("n_links"),
            F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
            F.sum(F.col("n") * F.col("docs")).alias("count_sum"),
        )
    )
    total = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return stored.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *map(total, ("n_links", "n_best", "count_sum")), "groups_sha256"
    )


def align_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The alignment of all documents, by the tokenizers in ``tokenizer_dir`` (or TOKENIZER_DIR)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    models = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(folder, name), "rb") as file:  # on the driver; tasks get the content
            models.append(file.read())
    return link_report(load(spark, data_dir, "documents"), *models)
