import re

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import decontamination, nearest, toxicity


def lower(text):
    return re.sub("[A-Z]", lambda c: c[0].lower(), text or "")


def hits_by_comparison(text, items, width=10):
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(t))
    own, hit, found = words(text), set(), set()
    for name, item in items:
        item = words(item)
        for k in range(max(1, len(item) - width + 1) if item else 0):
            run = item[k : k + width]
            for at in range(len(own) - len(run) + 1):
                if own[at : at + len(run)] == run:
                    hit |= set(range(at, at + len(run)))
                    found.add(str(name))
    return len(own), len(hit), sorted(found)


def test_benchmark_hits_match_comparison(spark, make_docs, odd_docs, invented, monkeypatch):
    items = [(10, invented(40, 1)), (9, invented(12, 2)), (3, "Only four, words here"), (4, "Solo!"), (5, None), (6, " .,"), (7, invented(40, 1))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    a, b = items[0][1].split(), items[1][1].split()
    texts = [
        (20, " ".join(["x", *a[5:30], "y", *b, *a[:9]])), (21, "now ONLY four words-here and solo"), (22, " ".join(a[:9])),
        (23, " ".join(a[3:13])), (24, " ".join([*a[3:12], "and", *a[12:]])), (25, ", ".join(b * 3)),
    ]
    docs = make_docs(texts).union(odd_docs).withColumn("items", F.lit("mine"))
    for most in (1 << 20, 50):  # in one block and in several
        monkeypatch.setattr(decontamination.blocks, "__defaults__", (most,))
        rows = decontamination.benchmark_hits(docs.drop("items"), benchmark).collect()
        assert len(rows) == docs.count()
        for r in rows:
            assert (r.n_words, r.n_hit, r["items"]) == hits_by_comparison(r.text, items), r.doc_id
    clean = decontamination.decontaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.where("doc_id >= 20").select("doc_id").collect() == [(22,)]
    assert decontamination.decontaminated(docs, benchmark.limit(0)).count() == docs.count()
    assert decontamination.decontaminated(docs.limit(0), benchmark).count() == 0


def best_segments_by_search(scores):
    """Take the best segment, then those of the parts on both sides of it."""
    best = max(((sum(scores[a:b]), -(b - a), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    total, _, a, b = best
    right = [(s + b, e + b, x) for s, e, x in best_segments_by_search(scores[b:])]
    return [*best_segments_by_search(scores[:a]), (a, b, total), *right]


def test_segments_match_search():
    random = np.random.default_rng(1)
    for _ in range(200):
        scores = random.integers(-5, 6, 12) + random.random(12) * 0.01
        found = [(a, b, round(s, 6)) for a, b, s in toxicity.segments(scores)]
        assert found == [(a, b, round(float(s), 6)) for a, b, s in best_segments_by_search(list(scores))]


def test_toxic_words_are_learnt(spark, make_docs, invented, odd_docs):
    # Made-up insults stand in for toxic words.
    rows = [(i, invented(40, i) + (" you florbish grumpf" if i % 5 == 0 else "")) for i in range(900)]
    docs = make_docs(rows)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)] + [(None, 1), (7, None)], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels)
    scored = toxicity.toxicity(docs.union(odd_docs), model).select("_row.doc_id", "score", "passages").collect()
    assert len(scored) == 900 + odd_docs.count() and all(0 <= r.score <= 1 for r in scored)
    right = [(r.score >= toxicity.REJECT) == (r.doc_id % 5 == 0) for r in scored if r.doc_id and r.doc_id >= 600]
    assert sum(right) / len(right) > 0.98
    for nothing in (labels.limit(0), labels.where("toxic = 0")):
        untaught = toxicity.learn(docs, nothing)
        assert toxicity.toxicity(odd_docs, untaught).count() == odd_docs.count()


def test_nearest_vectors_match_comparison(spark):
    random = np.random.default_rng(2)
    centres = random.normal(size=(30, 16))
    vectors = (centres[random.integers(0, 30, 1500)] + 0.5 * random.normal(size=(1500, 16))).astype(np.float32)
    vectors[100:140] = vectors[50]  # copies tie, so the smaller ids count
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] + [1.0] * 15), (None, [1.0] * 16), (5150, [None] + [1.0] * 15)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest.nearest(table, lambda i: i % 50 == 0).collect()
    wide = vectors.astype(float)
    hits = 0
    for q in range(0, 1500, 50):
        cosine = (wide * wide[q]).sum(1) / (np.linalg.norm(wide, axis=1) * np.linalg.norm(wide[q]))
        cosine[q] = -2
        best = np.lexsort((np.arange(1500), -cosine.round(12)))[:5].tolist()
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r for r, _, _ in own] == [1, 2, 3, 4, 5]
        assert all(abs(cosine[i] - s) < 1e-12 for _, i, s in own)
        hits += len({i for _, i, _ in own} & set(best))
    assert hits >= 0.9 * 150 and len(found) == 150
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 50] == [100, 101, 102, 103, 104]
    few = nearest.nearest(table.where("vec_id < 3 or vec_id >= 5000"), lambda i: i % 50 == 0).collect()
    assert {(r.query_id, r.vec_id) for r in few} == {(0, 1), (0, 2)}
    assert nearest.nearest(table.limit(0), lambda i: i % 50 == 0).count() == 0


def test_marks_that_clean_texts_hold_by_chance_weigh_little(spark, make_docs, invented):
    # Made-up marks: toxic texts repeat one, every third clean text holds it once.
    docs = make_docs([(i, invented(60, i) + " blarg" * (6 if i % 5 == 0 else i % 3 == 0)) for i in range(900)])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int")
    scored = toxicity.toxicity(docs, toxicity.learn(docs, labels)).select("_row.doc_id", "score").collect()
    right = [(r.score >= toxicity.REJECT) == (r.doc_id % 5 == 0) for r in scored if r.doc_id >= 600]
    assert sum(right) >= 0.97 * len(right)
