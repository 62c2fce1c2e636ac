"""Readers of delivered text files and count files, by exact round trip."""

from __future__ import annotations

import gzip

from orrery.operators import sketch as sk
from orrery.sources import read_counts, read_key_lines, read_table


def test_key_lines_round_trip(spark, tmp_path):
    # Made-up delivered files, one compressed, with junk lines.
    files = {"f1.txt.gz": ["12", " 7", "NA", "", "-3"], "f2.txt": [str(i) for i in range(1, 300)]}
    for name, lines in files.items():
        data = ("\n".join(lines) + "\n").encode()
        (tmp_path / name).write_bytes(gzip.compress(data) if name.endswith(".gz") else data)
    got = sorted((r["file_name"], r["line_no"], r["raw"]) for r in read_key_lines(spark, str(tmp_path)).collect())
    expected = sorted((n, i + 1, line) for n, lines in files.items() for i, line in enumerate(lines))
    assert got == expected
    good, bad = sk.parse_key_lines(read_key_lines(spark, str(tmp_path), glob="*.gz"))
    assert sorted(r["key"] for r in good.collect()) == [-3, 7, 12]
    assert sorted(r["reason"] for r in bad.collect()) == ["missing", "missing"]


def test_counts_file(spark, tmp_path):
    (tmp_path / "counts.tsv").write_text("1\t10\n 2 \t 5\nbad\tline\n")
    good, bad = read_counts(spark, str(tmp_path))
    assert sorted(tuple(r) for r in good.collect()) == [(1, 10), (2, 5)]
    assert [tuple(r) for r in bad.collect()] == [("bad\tline", "malformed")]


def test_equal_names_in_two_folders_are_two_files(spark, tmp_path):
    for day in ("day 1", "day+2"):
        (tmp_path / day).mkdir()
        (tmp_path / day / "part-0").write_text("1\n2\n")
    names = [r["file_name"] for r in read_key_lines(spark, str(tmp_path)).collect()]
    assert sorted(names) == ["day 1/part-0"] * 2 + ["day+2/part-0"] * 2
    good, _ = sk.parse_key_lines(read_key_lines(spark, str(tmp_path)))
    assert good.count() == 4


def test_declared_schema_reader(spark, data_root):
    df = read_table(spark, f"{data_root}/sf0.001", "arm_pulls")
    assert df.schema.simpleString() == (
        "struct<experiment_id:bigint,strategy:string,seq:bigint,arm:int,reward:double,logged_at:timestamp>"
    )


def test_first_files_by_name(spark, tmp_path):
    for name in ("b [2]", "a b", "d", "c+"):
        (tmp_path / name).write_text(f"{ord(name[0])}\n")
    for first, names in [(0, []), (2, ["a b", "b [2]"]), (9, ["a b", "b [2]", "c+", "d"])]:
        got = read_key_lines(spark, str(tmp_path), first=first).collect()
        assert sorted((r["file_name"], r["raw"]) for r in got) == [(n, str(ord(n[0]))) for n in names]
