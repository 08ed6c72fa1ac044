"""Seeded draws: hashed draws and Python's string-seeded generator."""

import random
from collections import Counter


def _requests(spark, seeds):
    return spark.createDataFrame(
        [(i, s, "c") for i, s in enumerate(seeds)], "request_id bigint, user_id string, corpus string"
    )


def _usable(spark, population):
    return spark.createDataFrame([("c", population)], "corpus string, population bigint")


def test_top_words_for_one_seed_match_the_request_job(spark, sf001, scratch_dir):
    from quarry.plans import words as W

    req = spark.read.parquet(f"{sf001}/sample_requests.parquet").where("user_id IS NOT NULL").orderBy("request_id").first()
    out = f"{scratch_dir}/seed-word-list"
    top = W.top_words_for_seed(spark, sf001, req.corpus, req.user_id, out).collect()
    batch = [r for r in W.sampled_top_words(spark, sf001).collect() if r.request_id == req.request_id]
    assert sorted((r.rank, r.word, r.n) for r in top) == sorted((r.rank, r.word, r.n) for r in batch)
    written = [r.value for r in spark.read.text(out).collect()]
    assert written == [w for _, w, _ in sorted((r.rank, r.word, r.n) for r in top)]


def _expected(drawn):
    counts = Counter(w for i in drawn if i for w in ("a", "b", f"w{i}"))
    return {w: (n, sum(counts.values())) for w, n in counts.items()}
