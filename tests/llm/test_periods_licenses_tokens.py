import os
import random
import re
from collections import Counter

import pytest

from quarry.llm import license_texts, licenses, periodic_runs, token_alignment


def runs_by_comparison(words):
    """Every maximal stretch of each period, compared word by word."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = period
        while at < len(words):
            start = at - period
            while at < len(words) and words[at] == words[at - period]:
                at += 1
            length = at - start
            smaller = any(all(words[k] == words[k - p] for k in range(start + p, at)) for p in range(1, period))
            if length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            at = at + 1 if length == period else at
    return sorted(found)


def test_runs_equal_those_found_by_comparison():
    chance = random.Random(3)
    for _ in range(3000):
        words = [chance.randrange(chance.choice([1, 2, 3, 4])) for _ in range(chance.randrange(80))]
        if words:  # repeat a stretch of them
            first, period = chance.randrange(len(words)), 1 + chance.randrange(20)
            for at in range(first, chance.randrange(first, len(words) + 1)):
                words[at] = words[first + (at - first) % period]
        assert periodic_runs.find_runs(words) == runs_by_comparison(words)


def test_repeats_are_dropped_and_all_rows_stay(make_docs, odd_docs):
    docs = make_docs([(1, "so  a b a b\na b a b end"), (2, "x x x x x"), (3, "x " * 9)])
    rows = periodic_runs.with_periodic_runs(docs.withColumnRenamed("lang", "collapsed")).collect()
    assert [r.collapsed for r in rows] == ["so a b end", "x x x x x", "x"]
    assert [[tuple(run) for run in r.runs] for r in rows] == [[(1, 8, 2)], [], [(0, 9, 1)]]
    odd = periodic_runs.run_report(odd_docs)
    assert odd.count() == odd_docs.count()
    assert odd.where("runs_sha256 is null or collapsed_sha256 is null").count() == 0
    assert periodic_runs.run_report(odd_docs.limit(0)).count() == 0


WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def base_places(text):
    words = WORD.findall((text or "").lower())
    names = [name.split() for name in license_texts.NAMES]
    return len(words), sorted(k for name in names for k in range(len(words)) if words[k : k + len(name)] == name)


def test_license_names_are_found_where_their_words_stand(make_docs, odd_docs):
    chance = random.Random(5)
    some = ["gnu", "General", "public", "license", "MIT", "apache", "CC", "by", "-", "x"]
    texts = {k: " ".join(chance.choices(some, k=60)) for k in range(40)}
    for row in licenses.license_report(make_docs([*texts.items()])).collect():
        n_words, starts = base_places(texts[row.doc_id])
        assert (row.n_words, row.n_base) == (n_words, len(starts))
        assert (row.first_word, row.last_word) == ((starts[0], starts[-1]) if starts else (None, None))
    odd = licenses.license_report(odd_docs)
    assert odd.count() == odd_docs.count()
    assert {tuple(r)[1:] for r in odd.where("doc_id <= 3").collect()} == {(0, 0, None, None, "", "", 0.0)}


def test_a_changed_notice_is_found_and_half_of_one_is_not(make_docs):
    words = license_texts.NOTICES["mit"].split()
    changed = " ".join(["Invented", "words", *words[:40], "indeed", *words[40:70], *words[72:]])
    rows = licenses.license_report(make_docs([(1, changed), (2, " ".join(words[: len(words) // 2]))])).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == ["mit", ""]
    assert rows[0].score > 0.8 > rows[1].score > 0.3


def random_tokens(chance, length):
    """(id, end) of made-up tokens that cover ``length`` bytes."""
    ends = sorted({length, *(chance.randrange(1, length) for _ in range(length // 3))})
    return [(chance.randrange(9), end) for end in ends]


def test_fragments_join_alike_wherever_the_bytes_are_cut():
    chance, join = random.Random(7), token_alignment.join
    for _ in range(300):
        a, b = random_tokens(chance, 40), random_tokens(chance, 40)

        def part(low, high):
            columns = [[[t[k] for t in side if low < t[1] <= high] for side in (a, b)] for k in (0, 1)]
            return token_alignment.fragment(*columns[0], *columns[1])

        x, y = sorted(chance.sample(range(1, 40), 2))
        one, two, three = part(0, x), part(x, y), part(y, 40)
        assert join(join(one, two), three) == join(one, join(two, three)) == part(0, 40)


@pytest.fixture(scope="module")
def models():
    folder = os.environ["TOKENIZER_DIR"]
    return [open(os.path.join(folder, name), "rb").read() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def aligned_directly(texts, models):
    """Each text's groups, from whole texts and the tokenizers' own libraries."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_str(models[0].decode()), SentencePieceProcessor(model_proto=models[1])
    a.encode_special_tokens = True
    sizes = token_alignment.Tokenizers(*models)
    for text in texts:
        ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        groups, ends, group = [], [0, 0], ([], [])
        at = [0, 0]
        while at[0] < len(ids[0]) or at[1] < len(ids[1]):
            side = 0 if ends[0] <= ends[1] and at[0] < len(ids[0]) else 1
            token = ids[side][at[side]]
            group[side].append(token)
            ends[side] += int((sizes.a_sizes, sizes.b_sizes)[side][token])
            at[side] += 1
            if ends[0] == ends[1]:
                groups.append(group)
                group = ([], [])
        yield groups


def test_tokens_align_as_in_whole_texts(monkeypatch, make_docs, invented, models):
    monkeypatch.setattr(token_alignment, "PART_CHARS", 120)  # so that texts are cut into several rounds of parts
    texts = [
        "short", " two  spaces \n and lines\n", "don't <|endoftext|> </s>\ttabs", "Straße 漢字漢字 ﬁne 🙂", "x" * 500,
        invented(900, 2), invented(30, 3), "  " * 200 + "end", "a\r\n b\n  c " * 40, "1234567 " * 30,
    ]
    rows = token_alignment.aligned_tokens(make_docs([*enumerate(texts)]), *models).collect()
    found = {row.doc_id: row for row in rows}
    for k, groups in enumerate(aligned_directly(texts, models)):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        links = Counter((x, y) for a, b in groups for x in a for y in b)
        assert found[k].groups == text
        assert {(link.a, link.b): link.n for link in found[k].links} == links
        assert (found[k].n_a, found[k].n_b) == tuple(sum(len(group[side]) for group in groups) for side in (0, 1))


def test_links_are_weighed_over_all_documents(make_docs, odd_docs, models):
    docs = make_docs([(1, "one two"), (2, "one three"), (3, None), (4, "a ▁ b")])
    rows = {row.doc_id: row for row in token_alignment.link_report(docs, *models).collect()}
    assert (rows[1].n_links, rows[1].n_best, rows[1].count_sum) == (2, 2, 3)
    assert tuple(rows[3])[1:] == tuple(rows[4])[1:] == (0, 0, 0, 0, 0, 0, "")
    assert token_alignment.link_report(odd_docs, *models).count() == odd_docs.count()
    assert token_alignment.link_report(odd_docs.limit(0), *models).count() == 0
