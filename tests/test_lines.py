"""Text files read back as lines numbered densely within each file."""

import os

from quarry.sources.lines import read_numbered_lines


def write(path, lines):
    with open(path, "w", encoding="utf-8", newline="") as fh:
        for line in lines:
            fh.write(line + "\n")


def test_dense_numbers_across_many_splits(spark, scratch_dir):
    root = os.path.join(scratch_dir, "numbered")
    files = {}
    for c in range(3):
        folder = os.path.join(root, f"corpus=c{c}")
        os.makedirs(folder, exist_ok=True)
        lines = [f"line {i} of c{c} " + "word " * (i % 17) for i in range(400 + 50 * c)]
        lines[7] = ""
        lines[8] = "   "
        lines[9] = "carriage\rreturn kept"
        files[f"c{c}"] = lines
        write(os.path.join(folder, "part-0.txt"), lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = read_numbered_lines(spark, root, schema="value STRING, corpus STRING").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_corpus = {}
    for r in got:
        by_corpus.setdefault(r.corpus, {})[r.line_no] = r.line
    for name, lines in files.items():
        assert by_corpus[name] == dict(enumerate(lines))


def test_nested_folders_number_each_file_from_one(spark, scratch_dir):
    root = os.path.join(scratch_dir, "nested-exports")
    files = {}
    for folder in ("a", "b/c"):
        os.makedirs(os.path.join(root, folder), exist_ok=True)
        for n in range(2):
            path = os.path.join(root, folder, f"part-{n}.csv")
            lines = [f"{folder}-{n}-{i}" for i in range(37 + n)] + [""]
            write(path, lines)
            files[os.path.realpath(path)] = lines
    got = read_numbered_lines(spark, root, first_line=1, recursive=True).collect()
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.realpath(r.file_path.removeprefix("file:")), {})[r.line_no] = r.line
    assert by_file == {p: {i + 1: line for i, line in enumerate(lines)} for p, lines in files.items()}


def test_no_line_is_lost_when_splits_change_before_the_rows_are_read(spark, scratch_dir):
    root = os.path.join(scratch_dir, "resplit")
    os.makedirs(root)
    write(os.path.join(root, "a.txt"), [f"line {i}" for i in range(20_000)])
    numbered = read_numbered_lines(spark, root)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        got = {r.line_no: r.line for r in numbered.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {i: f"line {i}" for i in range(20_000)}
