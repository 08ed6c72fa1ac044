import re

from pyspark.sql import functions as F

from quarry.llm import line_runs, near_duplicates


def shingle_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def groups(rows, width):
    """The least id that links between similar enough texts lead to, by comparing all pairs."""
    sets = [(i, shingle_set(text, width)) for i, text in rows]
    name = {i: i for i, _ in rows}
    for _ in rows:
        for i, a in sets:
            for j, b in sets:
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    name[i] = name[j] = min(name[i], name[j])
    return name


def test_near_duplicates_match_all_pairs(make_docs, invented):
    rows = [(i, invented(80, i)) for i in range(30)]
    for i in range(30, 70):  # copies with one word or a few changed, some of them copies of copies
        words = rows[i * 7 % 30 if i % 3 else i - 1][1].split()
        for k in range(i % 4):
            words[(i * 13 + k * 29) % 80] = f"new{i}"
        rows.append((i, " ".join(words)))
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(make_docs(rows), width=4).collect()}
    assert {i: r.component_id for i, r in found.items()} == groups(rows, 4)
    assert all(found[i].n_shingles == len(shingle_set(t, 4)) for i, t in rows)


def test_near_duplicates_of_odd_rows(odd_docs):
    rows = near_duplicates.near_duplicates(odd_docs, width=4).collect()
    assert len(rows) == odd_docs.count()
    assert all(r.component_id == r.doc_id and r.kept for r in rows)
    assert [r.n_shingles for r in rows if r.doc_id in (1, 2, 3)] == [0, 0, 0]
    assert near_duplicates.near_duplicates(odd_docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(odd_docs, make_docs, invented):
    text = invented(50, 1)
    docs = odd_docs.union(make_docs([(20, text), (21, text), (19, text + " end")])).withColumn("component", F.lit(1))
    kept = near_duplicates.one_of_each_group(docs)
    assert kept.columns == docs.columns
    ids = sorted((r.doc_id for r in kept.collect() if r.doc_id), key=int)
    assert ids == [1, 2, 3, 4, 5, 6, 7, 8, 19] and kept.where("doc_id is null").count() == 2


def test_a_long_chain_is_one_group(spark):
    links = spark.range(1, 300).selectExpr("id as a", "id + 1 as b")
    rows = near_duplicates.connected(links).collect()
    assert len(rows) == 300 and {r.component for r in rows} == {1}


def test_repeated_runs_of_lines_go(make_docs, odd_docs):
    docs = make_docs(
        [
            (1, "a\nb\nc\nd"), (2, "x\nb\nc\n\nd\ny"), (3, "a\nq\nb\nz"), (4, "p\nq1\nr\np\nq1\nr\nlast"), (5, "b"),
            (6, "b \n c\nd\n"),
        ]
    ).withColumn("lines", F.lit(0))
    found = {r.doc_id: (r.text, r.removed_lines) for r in line_runs.without_repeated_runs(docs).collect()}
    assert found == {
        1: ("a\nb\nc\nd", 0), 2: ("x\ny", 4), 3: ("a\nq\nb\nz", 0), 4: ("p\nq1\nr\nlast", 3), 5: ("b", 0), 6: ("", 3),
    }
    same = line_runs.without_repeated_runs(odd_docs)
    assert sorted(map(str, same.select("doc_id", "text").collect())) == sorted(map(str, odd_docs.select("doc_id", "text").collect()))
    assert line_runs.without_repeated_runs(odd_docs.limit(0)).count() == 0


def test_every_long_enough_run_is_found(make_docs):
    import random

    chosen = random.Random(3)
    first = [f"line {k}" for k in range(200)]
    rows, runs = [(0, "\n".join(first))], {}
    for i in range(1, 80):
        start, length = chosen.randrange(190), chosen.randrange(3, 10)
        runs[i] = len(first[start : start + length])
        rows.append((i, "\n".join([f"own {i}", *first[start : start + length], f"end {i}"])))
    found = {r.doc_id: r for r in line_runs.without_repeated_runs(make_docs(rows)).collect()}
    assert all(found[i].removed_lines == n and found[i].text == f"own {i}\nend {i}" for i, n in runs.items())


def test_long_lines_and_all_pairs_of_lines_are_runs(make_docs, invented):
    passage, short = invented(51, 1), invented(50, 2)
    pairs = [(10 + i, f"own {i}\nline {i}\nline {i + 1}\nend {i}") for i in range(0, 60, 2)]
    docs = make_docs(
        [(1, passage), (2, passage), (3, f"a\n {passage}\nb"), (4, short), (5, short), (6, "\n".join(f"line {k}" for k in range(62))), *pairs]
    )
    found = {r.doc_id: (r.text, r.removed_lines) for r in line_runs.without_repeated_runs(docs).collect()}
    assert [found[i] for i in range(1, 6)] == [(passage, 0), ("", 1), ("a\nb", 1), (short, 0), (short, 0)]
    assert all(found[10 + i] == (f"own {i}\nend {i}", 2) for i in range(0, 60, 2))


def test_a_run_goes_whole_though_its_middle_was_seen_before(make_docs):
    rows = []
    for i in range(40):
        run = [f"{name} {i}" for name in "abcd"]
        rows += [(i, "\n".join(run[1:3])), (100 + i, "\n".join(run)), (200 + i, "\n".join([f"own {i}", *run, f"end {i}"]))]
    found = {r.doc_id: r.text for r in line_runs.without_repeated_runs(make_docs(rows)).collect()}
    assert all(found[200 + i] == f"own {i}\nend {i}" for i in range(40))
