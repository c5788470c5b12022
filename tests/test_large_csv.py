"""Large CSV files are split over tasks unless a field holds a line break; the rows are made up."""

import pytest

from bloomline.sources.csv import read_csv_text, unbroken_files

PLAIN = [(str(i), 'say "hi", twice' if i % 5 == 0 else f"n{i}") for i in range(4000)]


def put(folder, name, rows):
    quoted = lambda t: '"' + t.replace('"', '""') + '"' if set(t) & set(',"\n') else t
    (folder / name).write_text("id,note\n" + "".join(f"{a},{quoted(b)}\n" for a, b in rows))


@pytest.fixture()
def small_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_files_without_inner_line_breaks_are_split(spark, tmp_path, small_splits):
    broken = [("x", "two\nlines")] + PLAIN[:3000]
    put(tmp_path, "plain + file.csv", PLAIN)
    put(tmp_path, "broken.csv", broken)
    put(tmp_path, "small.csv", [("s", "a\nb")])
    split, whole = unbroken_files(spark, str(tmp_path), 10_000)
    assert [p.rsplit("/", 1)[1] for p in split] == ["plain + file.csv"] and len(whole) == 2
    df = read_csv_text(spark, str(tmp_path), large=10_000)
    assert df.columns == ["id", "note"] and df.rdd.getNumPartitions() > 5
    expected = sorted(PLAIN + broken + [("s", "a\nb")])
    assert sorted(map(tuple, df.collect())) == expected == sorted(map(tuple, read_csv_text(spark, str(tmp_path)).collect()))
