"""Test CSV tables with multiple files, splits and multiline records. All data is synthetic."""

import csv
import io
import os
import random

import pytest
from pyspark.errors import PySparkException

from creaseline.operators.ordered import renumber_consecutively
from creaseline.operators.results import label_winner_by_best_innings
from creaseline.plans import csv_loads
from creaseline.schemas import MissingColumnsError, csv_columns
from creaseline.sources import csv_folders, csv_tables
from creaseline.sources.csv_files import load_deliveries, validate_files
from creaseline.sources.tables import read_table
from creaseline.sources.warehouse import Warehouse
from tests.support.rows import collect_column, read_rows
from tests.support.scans import rows_read

HEADER = "round,grade,matchup,opposition,batting_team,total_runs,total_wickets"


def session_with_split_size(spark, split_size):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_size)
    return session


def write_csv(path, rows, columns):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="") as file:
        writer = csv.DictWriter(file, columns, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)


def test_part_files_yield_increasing_ids_and_same_winners_as_single_file(
    spark, season, tmp_path
):
    rows = sorted(read_rows(season, "scores"), key=lambda row: row["row_id"])
    columns = list(csv_columns("scores"))
    size = len(rows) // 4 + 1
    write_csv(tmp_path / "whole/scores.csv", rows, columns)
    # These file names are in code-point order and would sort differently if URL-encoded.
    for i, name in enumerate(["a b.csv", "a+b.csv", "az.csv", "a~.csv"]):
        part_columns = columns[i:] + columns[:i]
        write_csv(
            tmp_path / "parts/scores.csv" / name,
            rows[i * size : (i + 1) * size],
            part_columns,
        )
    (tmp_path / "parts/scores.csv/empty.csv").touch()

    session = session_with_split_size(spark, "8k")
    single_df, parts_df = (
        read_table(session, f"{tmp_path}/{folder}", "scores")
        for folder in ("whole", "parts")
    )
    assert len(set(collect_column(parts_df, "row_id"))) == len(rows)
    assert collect_column(parts_df, "total_runs", "row_id") == [
        row["total_runs"] for row in rows
    ]
    expected, actual = (
        label_winner_by_best_innings(df).orderBy("row_id")
        for df in (single_df, parts_df)
    )
    assert actual.drop("row_id").collect() == expected.drop("row_id").collect()


def test_multiline_records_are_parsed_across_split_boundaries(spark, tmp_path):
    rng = random.Random(4)
    fragments = [
        "\n",
        "\r\n",
        '""',
        ",",
        "x",
        "é",
        "\n\n",
        f"\n{HEADER}\n",
        '\n1,1st,m,B,A,1,""9',
    ]

    def make_field():
        quoted = '"' + "".join(rng.choices(fragments, k=rng.randrange(5))) + '"'
        return rng.choice([quoted, quoted, "plain", 'O"Roe', ""])

    records = [
        f"1,1st,m,{make_field()},{make_field()},{runs},{make_field()}"
        for runs in range(400)
    ]
    records[200] = '1,1st,m,B,A,200,"' + "a line without quotes\n" * 400 + '"'
    contents = {
        "1.csv": "\r\n".join([HEADER, *records]),
        "2.csv": f'{HEADER}\n1,1st,m,"B",A,400,9\n',
    }
    (tmp_path / "scores.csv").mkdir()
    expected = []
    for name, text in contents.items():
        (tmp_path / "scores.csv" / name).write_text(text, newline="")
        expected += list(csv.reader(io.StringIO(text, newline="")))[1:]

    scores = read_table(session_with_split_size(spark, "2k"), str(tmp_path), "scores")
    actual = scores.orderBy("row_id").select(*csv_columns("scores")).collect()
    assert [
        ["" if value is None else str(value) for value in row] for row in actual
    ] == expected


@pytest.mark.parametrize("max_lines", [3, 1000])
def test_unclosed_quote_fails_the_read(spark, tmp_path, monkeypatch, max_lines):
    monkeypatch.setattr(csv_tables, "MAX_RECORD_LINES", max_lines)
    (tmp_path / "scores.csv").write_text(
        f'{HEADER}\n1,1st,m,B,A,1,"9\n' + "1,1st,m,B,A,1,9\n" * 9
    )
    with pytest.raises(PySparkException, match="Malformed line 2 of"):
        read_table(spark, str(tmp_path), "scores").collect()


def test_missing_column_error_names_the_part_file(spark, tmp_path):
    write_csv(tmp_path / "scores.csv/1.csv", [], HEADER.split(","))
    write_csv(tmp_path / "scores.csv/2.csv", [], HEADER.split(",")[1:])
    with pytest.raises(
        MissingColumnsError, match="2.csv lacks required columns: round"
    ):
        read_table(spark, str(tmp_path), "scores")


def test_renumbering_removes_gaps_within_and_across_buckets(spark):
    numbers = [
        -(2**40),
        -3,
        -1,
        *range(5, 9),
        2**14 + 1,
        2**14 + 3,
        2**15,
        2**15 + 1,
        2**50,
    ]
    df = spark.createDataFrame(
        [(n, n) for n in reversed(numbers)], "rank long, number long"
    )
    assert sorted(renumber_consecutively(df, "rank").collect()) == list(
        enumerate(numbers, 1)
    )


def test_multi_split_export_is_ingested_idempotently_in_chunks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_folders, "PART_LINES", 100)
    lines = [HEADER, *(f"1,1st,m,B,A,{runs},9" for runs in range(2, 1001))]
    lines[699] = "bad line"
    (tmp_path / "in").mkdir()

    def ingest(split_size):
        (tmp_path / "in/scores.csv").write_text("\r\n".join(lines), "utf-8-sig")
        warehouse = Warehouse(
            session_with_split_size(spark, split_size), f"{tmp_path}/out"
        )
        batches = csv_loads.ingest_folder(f"{tmp_path}/in", warehouse)
        return batches.orderBy("run_no").select("run_no", "n_rows").collect()

    assert ingest("2k") == ingest("5k") == [(1, 998)]
    warehouse = Warehouse(spark, f"{tmp_path}/out")
    assert (
        warehouse.table("appended/scores")
        .read()
        .filter("line_no != total_runs")
        .isEmpty()
    )
    assert collect_column(warehouse.table("quarantine/received").read(), "line_no") == [
        700
    ]
    files = read_table(spark, warehouse.root, "csv_files")
    assert max(text.count("\n") for text in collect_column(files, "content")) == 101
    assert validate_files(files).collect() == [(1, "scores", "ok", 0, 0, 1, 998)]

    lines[500], lines[900] = lines[900], lines[500]
    assert ingest("5k") == [(1, 998), (3, 998)]


def write_scores(path, runs, modified=None, n_lines=1):
    path.write_text(f"{HEADER}\n" + f"1,1st,m,B,A,{runs},9\n" * n_lines)
    if modified:
        os.utime(path, (modified, modified))


def get_received_file_names(warehouse, folder, trust_times=True):
    files = csv_folders.ingest_files(
        warehouse, f"{folder}/*.csv", trust_times=trust_times
    )
    return sorted(collect_column(files, "file_name"))


def test_trust_times_skips_files_with_unchanged_mtime(spark, warehouse, tmp_path):
    large = tmp_path / "large.csv"
    small = tmp_path / "small [1]{a,b}*.csv"
    write_scores(large, 1, modified=1000, n_lines=5000)
    write_scores(small, 1, modified=1000)
    assert get_received_file_names(warehouse, tmp_path) == [large.name, small.name]

    write_scores(small, 2, modified=500)
    names = []
    assert (
        rows_read(
            spark, lambda: names.extend(get_received_file_names(warehouse, tmp_path))
        )
        < 100
    )
    assert names == [small.name]

    write_scores(small, 3, modified=500)
    assert get_received_file_names(warehouse, tmp_path) == []
    assert get_received_file_names(warehouse, tmp_path, trust_times=False) == [
        small.name
    ]


def test_mtime_of_recently_written_file_is_not_trusted(warehouse, tmp_path):
    file = tmp_path / "scores.csv"
    write_scores(file, 1)
    assert get_received_file_names(warehouse, tmp_path) == [file.name]
    write_scores(file, 2, modified=file.stat().st_mtime)
    assert get_received_file_names(warehouse, tmp_path) == [file.name]


def test_large_ball_file_is_numbered_across_multiple_partitions(spark):
    header = ",".join(csv_columns("balls"))
    line = ",".join("1" for _ in csv_columns("balls"))
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    files = session.createDataFrame(
        [(1, "balls", None, f"{header}\n" + f"{line}\n\n" * 5000)],
        "file_id bigint, tab string, layout string, content string",
    )
    balls = load_deliveries(files).selectExpr(
        "line_no", "ball_seq", "spark_partition_id()"
    )
    line_numbers, ball_seqs, partition_ids = zip(*sorted(balls.collect()))
    assert line_numbers == tuple(range(2, 10_002, 2)) and ball_seqs == tuple(
        range(5000, 0, -1)
    )
    assert len(set(partition_ids)) > 4
