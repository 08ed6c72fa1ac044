"""Word-count jobs against their reference SQL, on a regular and an odd data folder."""

import pytest

from quarry.plans import words as W
from tests.oracle import assert_same, duck

CASES = [
    (W.line_tokens, W.LINE_TOKENS_SQL),
    (W.corpus_usable_lines, W.CORPUS_USABLE_LINES_SQL),
    (W.corpus_word_counts, W.CORPUS_WORD_COUNTS_SQL),
    (W.corpus_top_words, W.CORPUS_TOP_WORDS_SQL),
    (W.corpus_distinctive_words, W.CORPUS_DISTINCTIVE_WORDS_SQL),
    (W.corpus_phrases, W.CORPUS_PHRASES_SQL),
    (W.seed_draws, W.SEED_DRAWS_SQL),
    (W.sampled_lines, W.SAMPLED_LINES_SQL),
    (W.sampled_word_counts, W.SAMPLED_WORD_COUNTS_SQL),
    (W.sampled_top_words, W.SAMPLED_TOP_WORDS_SQL),
    (W.sampled_top_words_accuracy, W.SAMPLED_TOP_WORDS_ACCURACY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_word_lists_are_written_for_each_request(spark, data_root, monkeypatch, tmp_path):
    monkeypatch.setattr(W, "work_path", lambda spark, name: str(tmp_path / name))
    top = W.sampled_top_words_python_draws(spark, f"{data_root}/odd").orderBy("request_id", "rank").collect()
    lists = {}
    for row in top:
        lists.setdefault(row.request_id, []).append(row.word)
    folders = {int(f.name.split("=")[1]): f for f in (tmp_path / "sampled-top-words-python-draws").glob("request_id=*")}
    written = {k: "".join(p.read_text() for p in f.glob("*.txt")).splitlines() for k, f in folders.items()}
    assert written == lists
