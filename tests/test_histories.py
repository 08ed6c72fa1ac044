"""Register spans, monthly sales and seeded word counts of text files, on small rows."""

import datetime as dt
import random
from quarry.plans import orders, words


def test_monthly_sales_count_every_order_once(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        rows = orders.order_sales_by_month(spark, folder).collect()
        assert sum(r.orders for r in rows) == orders.orders_merge_by_id(spark, folder).count()
        assert all(r.month is None or len(r.month) == 7 for r in rows)


def test_texts_at_a_location_are_counted_on_their_own(spark, tmp_path):
    for name, text in {"one": "cat cat dog\nthe cat\n\nnever read\n", "two": "\nnothing\n", "three": "owl\n"}.items():
        (tmp_path / "texts" / f"corpus={name}").mkdir(parents=True)
        (tmp_path / "texts" / f"corpus={name}" / "a.txt").write_text(text)
    stop = spark.createDataFrame([("the",)], "word string")
    rows = words.top_words_of_texts(spark, str(tmp_path / "texts"), "0", stop, str(tmp_path / "lists")).collect()
    found = {(r.corpus, r["rank"]): (r.word, r.n) for r in rows}
    dogs = found["one", 2][1]
    assert found == {("one", 1): ("cat", 10_000 + dogs), ("one", 2): ("dog", dogs), ("three", 1): ("owl", 10_000)}
    assert [p.read_text() for p in (tmp_path / "lists" / "corpus=one").glob("*.txt")] == ["cat\ndog\n"]
