"""Word-count jobs over the corpus tables.

Each job reads ``corpus_lines`` (corpus, line_no, line) and ``stop_words`` (word) from
a data folder and returns a DataFrame. A corpus is read up to its first zero-length
line: a line-by-line reader stops there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.draws import generated_lines, hashed_lines
from quarry.operators import sampling, words
from quarry.session import work_path
from quarry.sources.line_index import fetch_lines, line_positions
from quarry.sources.lines import read_numbered_lines
from quarry.sources.tables import broadcast_if_small, load, replace_table, spread


def _inputs(spark: SparkSession, data_dir: str):
    return load(spark, data_dir, "corpus_lines"), load(spark, data_dir, "stop_words")


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every corpus line as its ordered words after stop-word removal."""
    lines, stop = _inputs(spark, data_dir)
    return words.line_tokens(lines, stop)


def read_corpus_files(spark: SparkSession, path: str) -> DataFrame:
    """Corpus text files read back as (corpus, line_no, line), line_no dense from 0.

    The folder holds one ``corpus=<name>`` subfolder per corpus with its text file(s);
    lines end at a line feed only, and empty lines keep their place.
    """
    lines = read_numbered_lines(spark, path, schema="value STRING, corpus STRING", first_line=0)
    return lines.select("corpus", "line_no", "line")


def index_texts(spark: SparkSession, texts_path: str, table_path: str) -> DataFrame:
    """Index plain text files by the byte position of every line and store the index as a table.

    The folder holds one ``corpus=<name>`` subfolder with one file for each text. The table is
    keyed by (corpus, line_no) and has each line's file, ``byte_offset`` and ``n_bytes``.
    """
    positions = line_positions(spark, texts_path, "value STRING, corpus STRING")
    rows = positions.select("corpus", "line_no", "byte_offset", "n_bytes", "file_path")
    replace_table(rows, table_path, ["corpus", "line_no"])
    return spark.read.parquet(table_path)


def sampled_lines_by_index(index: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, draw_id, line_no, line): the line behind every seeded draw, fetched through an index.

    ``index`` is that of :func:`index_texts`. It also tells where each text's first empty line
    is, so the texts themselves are read only where drawn lines are. A line drawn more than
    once is read once.
    """
    usable = words.usable_lines(index, length=F.col("n_bytes"))
    usable = usable.checkpoint()
    # Requests are few rows with 10,000 draws each, so even a small table of them is dealt over the cores.
    drawn = sampling.seed_draws(spread(requests), usable).select("corpus", "line_no").distinct()
    positions = index.where(F.col("line_no") < words.DEFAULT_POPULATION).join(drawn.hint("shuffle_hash"), ["corpus", "line_no"])
    return sampling.sampled_lines(requests, fetch_lines(positions), usable)


def corpus_usable_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus: total lines, first empty line, usable lines and sampling population."""
    return words.usable_lines(load(spark, data_dir, "corpus_lines"))


def _whole_corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, stop = _inputs(spark, data_dir)
    usable = words.lines_before_first_empty(lines)
    return words.tokenized_lines(usable.select("corpus", "line"), stop)


def corpus_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word in each corpus, read up to its first empty line."""
    toks = _whole_corpus_tokens(spark, data_dir)
    return words.word_counts(words.words_of(toks, ["corpus"]), ["corpus"])


def corpus_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent non-stop words of each whole corpus."""
    return words.top_k(corpus_word_counts(spark, data_dir), ["corpus"], 20)


def corpus_distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 words that set each corpus apart most from all the others."""
    return words.distinctive_words(corpus_word_counts(spark, data_dir))


def corpus_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 two-word phrases of each corpus whose words stand together most strikingly."""
    lines, stop = _inputs(spark, data_dir)
    return words.phrases(words.neighbouring_words(words.lines_before_first_empty(lines), stop))


def _requests(spark: SparkSession, data_dir: str):
    lines = load(spark, data_dir, "corpus_lines")
    requests = load(spark, data_dir, "sample_requests")
    # One row per corpus, used by several steps: stored once.
    usable = words.usable_lines(lines).checkpoint()
    return lines, requests, usable


def seed_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """10,000 hashed line draws per word-count request."""
    _, requests, usable = _requests(spark, data_dir)
    return sampling.seed_draws(requests, usable).select("request_id", "draw_id", "line_no")


def sampled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus line behind every draw, once per draw."""
    lines, requests, usable = _requests(spark, data_dir)
    # Every population is at most 50,000 lines, so only those lines can be drawn;
    # the bound reaches the Parquet scan as a pushed filter.
    candidates = lines.where(F.col("line_no") < words.DEFAULT_POPULATION)
    return sampling.sampled_lines(requests, candidates, usable)


def sampled_counts_for(
    requests: DataFrame, lines: DataFrame, stop: DataFrame, usable: DataFrame, draw=hashed_lines, most: int | None = None
) -> DataFrame:
    """(request_id, word, n, total) over each request's drawn lines, a line counted once per draw.

    Each line that can be drawn is tokenized once, however many requests draw it. With
    ``most``, only so many of a request's most frequent words are given.
    """
    candidates = lines.where(F.col("line_no") < words.DEFAULT_POPULATION).select("corpus", "line_no", "line")
    return sampling.sampled_words(requests, words.tokenized_lines(candidates, stop), usable, draw, most)


def _sampled_counts(spark: SparkSession, data_dir: str, draw=hashed_lines, most: int | None = None) -> DataFrame:
    lines, requests, usable = _requests(spark, data_dir)
    stop = load(spark, data_dir, "stop_words")
    return sampled_counts_for(requests, lines, stop, usable, draw, most)


def sampled_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word occurrences over each request's drawn lines, a line counted once per draw."""
    return _sampled_counts(spark, data_dir).drop("total")


def write_word_lists(top: DataFrame, path: str, key: str = "request_id") -> None:
    """Write each group's ranked words as text, one word per line in rank order, no counts.

    Each group becomes its own ``<key>=<value>`` folder; a group's few rows are sorted
    within its task, so no global sort is needed. The folders are spread over all cores, as
    making them takes longer than their few rows suggest.
    """
    (
        top.repartition(top.sparkSession.sparkContext.defaultParallelism, key)
        .sortWithinPartitions(key, "rank")
        .select(key, "word")
        .write.mode("overwrite")
        .option("lineSep", "\n")
        .partitionBy(key)
        .text(path)
    )


def sampled_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, the 20 most frequent words of its 10,000 hashed draws.

    The ranked lists are also written as word-list text files, one folder per request.
    """
    top = words.top_k(_sampled_counts(spark, data_dir, most=20), ["request_id"], 20).checkpoint()
    write_word_lists(top, work_path(spark, "sampled-top-words"))
    return top


def top_words_for_seed(
    spark: SparkSession, data_dir: str, corpus: str, seed: str, out_path: str, k: int = 20
) -> DataFrame:
    """The word count for one seed text over one corpus, written as a word list.

    Draws 10,000 lines from the corpus with the seed, counts their non-stop words and
    writes the top ``k`` words, one per line in rank order, to ``out_path``.
    """
    request = spark.createDataFrame([(0, seed, corpus)], "request_id BIGINT, user_id STRING, corpus STRING")
    lines, _, usable = _requests(spark, data_dir)
    counts = sampled_counts_for(request, lines, load(spark, data_dir, "stop_words"), usable, most=k)
    top = words.top_k(counts, ["request_id"], k).checkpoint()
    top.coalesce(1).sortWithinPartitions("rank").select("word").write.mode("overwrite").option(
        "lineSep", "\n"
    ).text(out_path)
    return top.select("rank", "word", "n")


def top_words_of_texts(
    spark: SparkSession, texts_path: str, seed: str, stop_words: DataFrame, out_path: str, k: int = 20
) -> DataFrame:
    """(corpus, rank, word, n): the seeded word count of every plain text file at a location.

    The folder holds one ``corpus=<name>`` subfolder per text. Each text is read up to its
    first empty line, 10,000 of its lines are drawn with the seed, and their ``k`` most
    frequent words are also written to ``out_path``, one per line in rank order.
    """
    lines = read_corpus_files(spark, texts_path).checkpoint()
    usable = words.usable_lines(lines).checkpoint()
    requests = usable.select(F.col("corpus").alias("request_id"), F.lit(seed).alias("user_id"), "corpus")
    counts = sampled_counts_for(requests, lines, stop_words, usable, most=k)
    top = words.top_k(counts, ["request_id"], k).withColumnRenamed("request_id", "corpus").checkpoint()
    write_word_lists(top, out_path, "corpus")
    return top


def sampled_top_words_python_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, the top 20 words with draws from Python's string-seeded generator.

    The ranked lists are also written as word-list text files, one folder per request.
    """
    top = words.top_k(_sampled_counts(spark, data_dir, generated_lines, 20), ["request_id"], 20).checkpoint()
    write_word_lists(top, work_path(spark, "sampled-top-words-python-draws"))
    return top


def sampled_top_words_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, how far its sampled top words are from an exact count of the same lines."""
    lines, requests, usable = _requests(spark, data_dir)
    stop = load(spark, data_dir, "stop_words")
    population = lines.join(broadcast_if_small(usable.select("corpus", "population")), "corpus")
    counted = words.tokenized_lines(population.where("line_no < population").select("corpus", "line"), stop)
    exact = words.word_counts(words.words_of(counted, ["corpus"]), ["corpus"])
    return words.sample_accuracy(sampled_counts_for(requests, lines, stop, usable, most=20), exact, requests)


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Per corpus, the k most frequent words with their counts as estimates.

    Counts are combined in each task before the shuffle and the per-corpus top k is
    limited on the map side as well, so only candidate rows cross the network; the
    estimates are the exact counts, well inside a 1% error bound.
    """
    top = words.top_k(corpus_word_counts(spark, data_dir), ["corpus"], k)
    return top.select("corpus", "word", F.col("n").cast("double").alias("n_est"))


def approx_distinct_words(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per corpus, a HyperLogLog++ estimate of distinct words and the exact token count.

    The sketch is merged map-side, so nothing per word is shuffled; ``rsd`` 0.01 keeps
    the estimate well inside a 5% relative error.
    """
    toks = words.words_of(_whole_corpus_tokens(spark, data_dir), ["corpus"])
    return toks.groupBy("corpus").agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"),
        F.count(F.lit(1)).cast("bigint").alias("exact_tokens"),
    )


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return, used by the
# tests over tables registered as views under their own names. DuckDB's lower() has
# no full case folding, so the multi-letter folds that occur in text are spelled out.

_TOKENS_SQL = r"""
folded AS (
  SELECT corpus, line_no,
    regexp_split_to_array(
      replace(replace(replace(lower(replace(
        translate(line, ' ' || chr(9) || ',;.?!-:@[](){}_*/', repeat(' ', 19)),
        'İ', 'i' || chr(775))), 'ß', 'ss'), 'ﬁ', 'fi'), 'ς', 'σ'),
      '[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'
    ) AS toks
  FROM corpus_lines),
raw_tokens AS (
  SELECT corpus, line_no, unnest(toks) AS word, generate_subscripts(toks, 1) AS i FROM folded),
kept AS (
  SELECT * FROM raw_tokens
  WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words)),
tokens AS (
  SELECT corpus, line_no,
         (row_number() OVER (PARTITION BY corpus, line_no ORDER BY i) - 1)::BIGINT AS pos, word
  FROM kept),
first_empty AS (
  SELECT corpus, count(*)::BIGINT AS total_lines,
         min(CASE WHEN length(line) = 0 THEN line_no END)::BIGINT AS first_empty_line_no
  FROM corpus_lines GROUP BY corpus),
usable AS (
  SELECT f.corpus, f.total_lines, f.first_empty_line_no,
         count(*) FILTER (WHERE f.first_empty_line_no IS NULL
                          OR c.line_no < f.first_empty_line_no)::BIGINT AS usable_lines
  FROM first_empty f JOIN corpus_lines c USING (corpus)
  GROUP BY ALL),
whole_counts AS (
  SELECT t.corpus, t.word, count(*)::BIGINT AS n
  FROM tokens t JOIN usable u USING (corpus)
  WHERE u.first_empty_line_no IS NULL OR t.line_no < u.first_empty_line_no
  GROUP BY ALL),
draws AS (
  SELECT r.request_id, r.corpus, d.range AS draw_id,
         (('0x' || substr(md5(r.user_id || ':' || d.range::VARCHAR), 1, 15))::BIGINT
           % least(u.usable_lines, 50000))::BIGINT AS line_no
  FROM sample_requests r JOIN usable u USING (corpus), range(10000) d
  WHERE r.user_id IS NOT NULL AND u.usable_lines > 0),
sampled_counts AS (
  SELECT d.request_id, t.word, count(*)::BIGINT AS n
  FROM draws d JOIN tokens t ON t.corpus = d.corpus AND t.line_no = d.line_no
  GROUP BY ALL)
"""

LINE_TOKENS_SQL = f"WITH {_TOKENS_SQL} SELECT corpus, line_no, pos, word FROM tokens"

CORPUS_USABLE_LINES_SQL = f"""WITH {_TOKENS_SQL}
SELECT corpus, total_lines, first_empty_line_no, usable_lines,
       least(usable_lines, 50000)::BIGINT AS population FROM usable"""

CORPUS_WORD_COUNTS_SQL = f"WITH {_TOKENS_SQL} SELECT corpus, word, n FROM whole_counts"

CORPUS_TOP_WORDS_SQL = f"""WITH {_TOKENS_SQL}
SELECT corpus, rank::INT AS rank, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY corpus ORDER BY n DESC, word) AS rank
  FROM whole_counts) WHERE rank <= 20"""

CORPUS_DISTINCTIVE_WORDS_SQL = f"""WITH {_TOKENS_SQL},
shares AS (
  SELECT corpus, word, n AS a, sum(n) OVER (PARTITION BY word) - n AS b,
         sum(n) OVER (PARTITION BY corpus) AS c, sum(n) OVER () - sum(n) OVER (PARTITION BY corpus) AS d
  FROM whole_counts),
scored AS (
  SELECT *, 2 * (a * ln(a / (c * (a + b) / (c + d)))
                 + CASE WHEN b = 0 THEN 0 ELSE b * ln(b / (d * (a + b) / (c + d))) END) AS score
  FROM shares WHERE a * d > b * c),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY corpus ORDER BY round(score, 8) DESC, word) AS rank FROM scored)
SELECT corpus, rank::INT AS rank, word, a::BIGINT AS n, score FROM ranked WHERE rank <= 20"""

CORPUS_PHRASES_SQL = f"""WITH {_TOKENS_SQL},
placed AS (
  SELECT corpus, line_no, word, row_number() OVER (PARTITION BY corpus, line_no ORDER BY i) AS pos
  FROM raw_tokens JOIN usable USING (corpus)
  WHERE word <> '' AND (first_empty_line_no IS NULL OR line_no < first_empty_line_no)),
pairs AS (
  SELECT a.corpus, a.word AS first_word, b.word AS second_word, count(*) AS n
  FROM placed a JOIN placed b ON a.corpus = b.corpus AND a.line_no = b.line_no AND b.pos = a.pos + 1
  WHERE a.word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
    AND b.word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL) GROUP BY ALL),
totals AS (
  SELECT *, sum(n) OVER (PARTITION BY corpus, first_word)::DOUBLE AS r,
         sum(n) OVER (PARTITION BY corpus, second_word)::DOUBLE AS c, sum(n) OVER (PARTITION BY corpus)::DOUBLE AS t
  FROM pairs),
scored AS (
  SELECT *, 2 * (n * ln(n / (r * c / t)) + CASE WHEN r > n THEN (r - n) * ln((r - n) / (r * (t - c) / t)) ELSE 0 END
                 + CASE WHEN c > n THEN (c - n) * ln((c - n) / ((t - r) * c / t)) ELSE 0 END
                 + CASE WHEN t - r - c + n > 0
                        THEN (t - r - c + n) * ln((t - r - c + n) / ((t - r) * (t - c) / t)) ELSE 0 END) AS score
  FROM totals WHERE n * t > r * c),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY corpus ORDER BY round(score, 7) DESC, first_word, second_word) AS rank FROM scored)
SELECT corpus, rank::INT AS rank, first_word, second_word, n::BIGINT AS n, score FROM ranked WHERE rank <= 20"""

SEED_DRAWS_SQL = f"WITH {_TOKENS_SQL} SELECT request_id, draw_id, line_no FROM draws"

SAMPLED_LINES_SQL = f"""WITH {_TOKENS_SQL}
SELECT d.request_id, d.draw_id, d.line_no, c.line
FROM draws d JOIN corpus_lines c ON c.corpus = d.corpus AND c.line_no = d.line_no"""

SAMPLED_WORD_COUNTS_SQL = f"WITH {_TOKENS_SQL} SELECT request_id, word, n FROM sampled_counts"

SAMPLED_TOP_WORDS_SQL = f"""WITH {_TOKENS_SQL}
SELECT request_id, rank::INT AS rank, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY n DESC, word) AS rank
  FROM sampled_counts) WHERE rank <= 20"""

SAMPLED_TOP_WORDS_ACCURACY_SQL = f"""WITH {_TOKENS_SQL},
exact AS (
  SELECT corpus, word, n, n / sum(n) OVER (PARTITION BY corpus) AS share,
         row_number() OVER (PARTITION BY corpus ORDER BY n DESC, word) AS rank
  FROM (SELECT t.corpus, t.word, count(*) AS n FROM tokens t JOIN usable u USING (corpus)
        WHERE t.line_no < least(u.usable_lines, 50000) GROUP BY ALL)),
sampled AS (
  SELECT request_id, word, n / sum(n) OVER (PARTITION BY request_id) AS share,
         row_number() OVER (PARTITION BY request_id ORDER BY n DESC, word) AS rank
  FROM sampled_counts)
SELECT s.request_id, count(*)::BIGINT AS listed, count(*) FILTER (WHERE e.rank <= 20)::BIGINT AS shared,
       max(abs(s.share - e.share) / e.share) AS max_error
FROM sampled s JOIN sample_requests r USING (request_id) JOIN exact e ON e.corpus = r.corpus AND e.word = s.word
WHERE s.rank <= 20 GROUP BY ALL"""

WORD_COUNT_STREAM_SQL = f"WITH {_TOKENS_SQL} SELECT corpus, word, count(*)::BIGINT AS n FROM tokens GROUP BY ALL"

TEXT_LINE_INDEX_SQL = """
SELECT corpus, line_no, (sum(strlen(line) + 1) OVER (PARTITION BY corpus ORDER BY line_no) - strlen(line) - 1)::BIGINT AS byte_offset,
       strlen(line)::BIGINT AS n_bytes
FROM corpus_lines"""

# Corpus files written from corpus_lines and read back give corpus_lines itself.
CORPUS_LINE_SCAN_SQL = "SELECT corpus, line_no, line FROM corpus_lines"
