"""Word operators: stop-word removal, tokens per line, usable lines, counts and top-k.

All operators take and return DataFrames. Token arrays are filtered in place (no
explode-and-regroup), counts use Spark's partial and final hash aggregation, and the
per-group top-k lets the optimizer insert a map-side group limit before the shuffle,
so a corpus that holds a third of all words never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import tokenize
from quarry.sources.tables import broadcast_if_small

# The word count reads at most this many lines of a corpus (its sampling population).
DEFAULT_POPULATION = 50_000


def listed(stop_words: DataFrame) -> list[str]:
    """The words of the list (``word``), a short dictionary of a language's commonest ones.

    It travels with the plan as a hashed set, so lines are neither shuffled nor joined.
    """
    return [row["word"] for row in stop_words.where("word is not null").distinct().toLocalIterator()]


def without_stop_words(words: Column, stop_words: DataFrame) -> Column:
    """Keep the words that the list lacks, in order, repeats included."""
    stop = listed(stop_words)
    return F.filter(words, lambda word: ~word.isin(stop)) if stop else words


def tokenized_lines(lines: DataFrame, stop_words: DataFrame, text_col: str = "line") -> DataFrame:
    """Add ``words``: the line's tokens with stop words removed, in line order."""
    return lines.withColumn("words", without_stop_words(tokenize(F.col(text_col)), stop_words))


def line_tokens(lines: DataFrame, stop_words: DataFrame, keys=("corpus", "line_no")) -> DataFrame:
    """One row per remaining token: keys..., pos (0-based among kept tokens), word."""
    toks = tokenized_lines(lines.select(*keys, "line"), stop_words)
    # The outer variant keeps Catalyst from re-evaluating the tokenizer in an
    # inferred "non-empty array" filter; empty lines come out as one null row.
    return (
        toks.select(*keys, F.posexplode_outer("words").alias("pos", "word"))
        .where(F.col("word").isNotNull())
        .withColumn("pos", F.col("pos").cast("bigint"))
    )


def usable_lines(lines: DataFrame, population_cap: int = DEFAULT_POPULATION, length: Column | None = None) -> DataFrame:
    """Per corpus: total lines, first zero-length line, lines before it, sampling population.

    ``length`` gives a line's length where ``lines`` has no text (``line``).
    Two small aggregations over (corpus, line_no, length(line)) only; both use partial
    aggregation on the map side, so the hot corpus is folded into one running count per
    task before anything is shuffled.
    """
    length = F.length("line") if length is None else length
    slim = lines.select("corpus", "line_no", (length == 0).alias("_empty"))
    first = broadcast_if_small(
        slim.groupBy("corpus").agg(
            F.count(F.lit(1)).alias("total_lines"),
            F.min(F.when(F.col("_empty"), F.col("line_no"))).alias("first_empty_line_no"),
        )
    )
    before = (
        slim.join(first.select("corpus", "first_empty_line_no"), "corpus")
        .groupBy("corpus")
        .agg(
            F.count_if(
                F.col("first_empty_line_no").isNull()
                | (F.col("line_no") < F.col("first_empty_line_no"))
            ).alias("usable_lines")
        )
    )
    return first.join(before, "corpus").select(
        "corpus",
        F.col("total_lines").cast("bigint"),
        F.col("first_empty_line_no").cast("bigint"),
        F.col("usable_lines").cast("bigint"),
        F.least(F.col("usable_lines"), F.lit(population_cap)).cast("bigint").alias("population"),
    )


def lines_before_first_empty(lines: DataFrame) -> DataFrame:
    """Keep each corpus's lines that come before its first zero-length line."""
    first_empty = broadcast_if_small(
        lines.where(F.length("line") == 0).groupBy("corpus").agg(F.min("line_no").alias("_stop_at"))
    )
    return (
        lines.join(first_empty, "corpus", "left")
        .where(F.col("_stop_at").isNull() | (F.col("line_no") < F.col("_stop_at")))
        .drop("_stop_at")
    )


def word_counts(tokens: DataFrame, group_cols=("corpus",), weight: str | None = None) -> DataFrame:
    """Count word occurrences per group; ``weight`` multiplies a row's contribution."""
    n = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return tokens.groupBy(*group_cols, "word").agg(n.cast("bigint").alias("n"))


def words_of(tokenized: DataFrame, group_cols=("corpus",), weight: str | None = None) -> DataFrame:
    """Explode a ``words`` array column into (group..., word[, weight]) rows."""
    extra = [weight] if weight else []
    return tokenized.select(*group_cols, *extra, F.explode_outer("words").alias("word")).where(
        F.col("word").isNotNull()
    )


def top_k(counts: DataFrame, group_cols=("corpus",), k: int = 20) -> DataFrame:
    """Per group, the k most frequent words: n descending, then word in code-point order.

    Ties at the cut are not extended. ``row_number`` filtered by a constant lets Spark
    apply a partial per-group limit before the shuffle (WindowGroupLimit).
    """
    w = Window.partitionBy(*group_cols).orderBy(F.col("n").desc(), F.col("word").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(*group_cols, F.col("rank").cast("int"), "word", "n")
    )


def distinctive_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """Per corpus, the ``k`` words that set it apart most from all other corpora, with their counts.

    ``counts`` has (corpus, word, n). A word's score is the log-likelihood ratio of its counts in the
    corpus and in all others against equal shares in both; only words with a larger share in the
    corpus take part. Ties go by word in code-point order.
    """
    counts = counts.checkpoint()
    sizes = counts.groupBy("corpus").agg(F.sum("n").alias("c"))
    sizes = broadcast_if_small(sizes.crossJoin(counts.agg(F.sum("n").alias("total"))))
    everywhere = counts.groupBy("word").agg(F.sum("n").alias("everywhere"))
    compared = (
        counts.join(everywhere, "word")
        .join(sizes, "corpus")
        .select("corpus", "word", F.col("n").alias("a"), (F.col("everywhere") - F.col("n")).alias("b"), "c", (F.col("total") - F.col("c")).alias("d"))
    )
    whole = lambda name: F.col(name).cast("decimal(19,0)")
    ratio = lambda own, size: F.col(own) * F.ln(F.col(own) / (F.col(size) * ((F.col("a") + F.col("b")) / (F.col("c") + F.col("d")))))
    score = 2 * (ratio("a", "c") + F.when(F.col("b") > 0, ratio("b", "d")).otherwise(0.0))
    order = Window.partitionBy("corpus").orderBy(F.col("score").desc(), "word")
    return (
        compared.where(whole("a") * whole("d") > whole("b") * whole("c"))
        .withColumn("score", score)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("corpus", "rank", "word", F.col("a").alias("n"), "score")
    )


def neighbouring_words(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """(corpus, first_word, second_word): every two neighbouring words of a line, neither a stop word.

    Stop words keep their place, so the words on both sides of one are no neighbours.
    """
    words = lines.select("corpus", tokenize(F.col("line")).alias("words"))
    pairs = F.arrays_zip(F.col("words").alias("first_word"), F.slice("words", 2, F.size("words")).alias("second_word"))
    pair = words.select("corpus", F.explode_outer(pairs).alias("pair")).select("corpus", "pair.*").dropna()
    stop = listed(stop_words)
    return pair.where(~F.col("first_word").isin(stop) & ~F.col("second_word").isin(stop)) if stop else pair


def phrases(pairs: DataFrame, k: int = 20) -> DataFrame:
    """Per corpus, the ``k`` two-word phrases whose words stand together most strikingly.

    ``pairs`` has a row (corpus, first_word, second_word) for each occurrence. A phrase's score is
    the log-likelihood ratio of its count against words that don't depend on each other; only phrases
    more frequent than that take part. Ties go by the words in code-point order.
    """
    counts = pairs.groupBy("corpus", "first_word", "second_word").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = lambda name, *keys: counts.groupBy("corpus", *keys).agg(F.sum("n").alias(name))
    compared = (
        counts.join(total("r", "first_word"), ["corpus", "first_word"])
        .join(total("c", "second_word"), ["corpus", "second_word"])
        .join(broadcast_if_small(total("total")), "corpus")
    )
    # The smaller total first, so that phrases with swapped totals get the same score to the last bit.
    low, high, size, n = F.least("r", "c"), F.greatest("r", "c"), F.col("total"), F.col("n")
    real = lambda count: count.cast("double")
    cell = lambda found, a, b: F.when(found > 0, found * F.ln(found / (real(a) * real(b) / size))).otherwise(0.0)
    score = 2 * (
        cell(n, low, high) + cell(low - n, low, size - high) + cell(high - n, size - low, high) + cell(size - low - high + n, size - low, size - high)
    )
    whole = lambda count: count.cast("decimal(19,0)")
    order = Window.partitionBy("corpus").orderBy(F.col("score").desc(), "first_word", "second_word")
    return (
        compared.where(whole(n) * whole(size) > whole(low) * whole(high))
        .withColumn("score", score)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("corpus", "rank", "first_word", "second_word", "n", "score")
    )


def sample_accuracy(sampled: DataFrame, exact: DataFrame, requests: DataFrame, k: int = 20) -> DataFrame:
    """How far each request's ``k`` most frequent sampled words are from an exact count.

    ``sampled`` has (request_id, word, n, total) for those words at least, ``total`` counting all of a
    request's words, ``exact`` (corpus, word, n) over the lines that were sampled from, and ``requests``
    (request_id, corpus). ``listed`` and ``shared`` count a request's top words
    and those also among the corpus's exact ones; ``max_error`` is the largest relative error of a
    listed word's share of all words.
    """
    exact = exact.checkpoint()
    share = F.col("n") / F.col("total")
    listed = top_k(sampled, ["request_id", "total"], k).select("request_id", "word", share.alias("share"))
    best = top_k(exact, ["corpus"], k).select("corpus", "word", F.lit(True).alias("best"))
    totals = exact.groupBy("corpus").agg(F.sum("n").alias("total"))
    known = exact.join(totals, "corpus").select("corpus", "word", share.alias("exact_share"))
    error = F.abs(F.col("share") - F.col("exact_share")) / F.col("exact_share")
    return (
        listed.join(requests.select("request_id", "corpus"), "request_id")
        .join(known.join(best, ["corpus", "word"], "left"), ["corpus", "word"])
        .groupBy("request_id")
        .agg(F.count(F.lit(1)).alias("listed"), F.count("best").alias("shared"), F.max(error).alias("max_error"))
    )
