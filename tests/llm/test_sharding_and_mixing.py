from collections import Counter
from zlib import crc32

from pyspark.sql import functions as F

from quarry.llm import mixing, sharding


def write(df, folder, name):
    df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_shards_have_near_equal_bytes_and_gapless_places(spark, make_docs, invented, tmp_path):
    docs = make_docs([(i, invented(1 + i % 50, i)) for i in range(2000)])
    rows = sharding.shard_documents(spark, write(docs, tmp_path, "documents")).collect()
    loads, places = Counter(), {}
    for row in rows:
        loads[row.shard] += row["size"]
        places.setdefault(row.shard, []).append(row.slot)
    assert len(rows) == 2000 and sorted(loads) == list(range(8))
    assert max(loads.values()) - min(loads.values()) <= 500
    assert all(sorted(x) == list(range(len(x))) for x in places.values())


def test_shards_of_odd_and_no_rows(spark, odd_docs, tmp_path):
    rows = sharding.shard_documents(spark, write(odd_docs, tmp_path, "documents")).collect()
    assert len(rows) == odd_docs.count()
    sizes = {(r.doc_id, r.text_crc32): r["size"] for r in rows}
    assert sizes[1, 0] == 1 and sizes[7, crc32("Straße ΟΔΟΣ 漢字 ﬁne".encode())] == len("Straße ΟΔΟΣ 漢字 ﬁne".encode()) + 1
    assert sharding.shard_documents(spark, write(odd_docs.limit(0), tmp_path, "documents")).count() == 0


def test_rebalancing_edits_the_stored_map(spark, make_docs, invented, tmp_path):
    path = str(tmp_path / "slots")
    docs = make_docs([(i, invented(30, i)) for i in range(1000)])
    before = {r.doc_id: r.shard for r in sharding.assign_shards(docs, 4, map_path=path).collect()}
    after = {r.doc_id: r.shard for r in sharding.assign_shards(docs, 5, map_path=path).collect()}
    assert sharding.read_slot_map(spark, path, 2).count() == sharding.SLOTS
    assert sharding.read_slot_map(spark, path).first().version == 3
    moved = [i for i in before if before[i] != after[i]]
    assert len(moved) <= 260 and Counter(after[i] for i in moved)[4] > 0.9 * len(moved)


def targets_by_rounds(sizes, weights=(1, 2, 3), most=3):
    """Share by weight, hold what exceeds its limit, and share again until nothing does."""
    names = sorted(x for x in sizes if x is not None) + [None] * (None in sizes)
    weight = {x: weights[k % len(weights)] for k, x in enumerate(names)}
    held = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[x] for x in held)
        free = sum(weight[x] for x in names if x not in held)
        target = {x: most * sizes[x] if x in held else left * weight[x] / free for x in names}
        over = {x for x in names if x not in held and target[x] > most * sizes[x]}
        if not over:
            return target
        held |= over


def test_targets_match_sharing_in_rounds(spark):
    sizes = {"a": 10, "b": 5000, "c": 1, "d": 0, "é": 40, "z": 900, None: 30}
    rows = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    expected = targets_by_rounds(sizes)
    assert all(abs(r.target - expected[r.source]) < 1e-6 for r in rows) and len(rows) == len(sizes)


def test_mix_repeats_documents_towards_their_targets(spark, make_docs, invented, odd_docs, tmp_path):
    docs = make_docs([(i, invented(20 + i % 7, i), "abc"[i % 17 % 3]) for i in range(3000)]).withColumn("copies", F.lit("kept"))
    rows = mixing.mix_documents(spark, write(docs, tmp_path, "documents")).collect()
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken in (0, r["size"], 2 * r["size"], 3 * r["size"])
    assert all(abs(taken[s] / target[s] - 1) < 0.08 for s in target)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in rows)
    assert mixing.mix_documents(spark, write(odd_docs, tmp_path, "documents")).count() == odd_docs.count()
    assert mixing.mixed_documents(odd_docs.limit(0)).count() == 0
