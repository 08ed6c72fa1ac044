"""Physical plans: pushed filters, map-side limits and aggregation, no Python in hot paths."""

from quarry.operators import orders as O
from quarry.plans import words as W


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_order_filter_reaches_the_parquet_scan(spark, scratch_dir):
    path = f"{scratch_dir}/typed-orders-plan"
    spark.createDataFrame(
        [(1, 2, "P", "Electronics", 400.0, "d", 1, "C", "PayPal", "Shipped")], O.ORDER_SCHEMA
    ).write.mode("overwrite").parquet(path)
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = plan_of(O.electronics_paypal_over_300(spark.read.parquet(path)))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters" in plan
    for pushed in ("EqualTo(Category,Electronics)", "GreaterThan(Price,300.0)", "EqualTo(PaymentMethod,PayPal)"):
        assert pushed in plan


def test_top_words_limit_each_group_before_the_shuffle(spark, sf001):
    plan = plan_of(W.corpus_top_words(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_tokenizing_runs_without_python(spark, sf001):
    plan = plan_of(W.line_tokens(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PythonUDF" not in plan


def test_line_bound_of_sampling_reaches_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = plan_of(W.sampled_lines(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "LessThan(line_no,50000)" in plan


def test_draws_are_made_beside_the_lines(spark, sf001):
    for job in (W.sampled_top_words_accuracy, W.sampled_word_counts, W.sampled_lines):
        plan = plan_of(job(spark, sf001))
        assert "CoGroup" in plan and "md5" not in plan
