"""Tests for warehouse tables, CSV readers and maintenance jobs."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from creaseline.operators.deliveries import delivery_metrics
from creaseline.operators.inplay import inplay_features
from creaseline.plans import csv_loads
from creaseline.schemas import MissingColumnsError
from creaseline.sources.csv_folders import ingest_files
from creaseline.sources.tables import read_table
from tests.support.rows import collect_column
from tests.support.scans import rows_read
from tests.support.stops import fail_before_write

SCORES_HEADER = "round,grade,matchup,opposition,batting_team,total_runs,total_wickets"


def test_read_returns_latest_overwrite_plus_later_appends(spark, warehouse):
    numbers = warehouse.table("numbers", {"id": "bigint"})
    assert numbers.read().isEmpty()
    numbers.append(spark.range(2))
    snapshot_df = numbers.read()
    numbers.replace(snapshot_df.selectExpr("id + 10 id"))
    numbers.append(spark.range(1))
    assert collect_column(numbers.read(), "id", "id") == [0, 10, 11]
    assert collect_column(snapshot_df, "id", "id") == [0, 1]


def test_put_overwrites_existing_partition(spark, warehouse):
    numbers = warehouse.table("numbers")
    numbers.put("batch-1", spark.range(5))
    numbers.put("batch-2", spark.range(7, 8))
    numbers.put("batch-1", spark.range(2))
    assert collect_column(numbers.read(), "id", "id") == [0, 1, 7]
    assert numbers.partitions() == ["batch-1", "batch-2"]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    numbers = warehouse.table("numbers")
    numbers.replace(spark.range(3))
    with pytest.raises(PySparkException):
        numbers.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) id"), "next"
        )
    assert numbers.read().count() == 3
    assert numbers.replace(spark.range(9), "next").count() == 9


def test_missing_input_error_includes_table_name(spark, tmp_path):
    (tmp_path / "scores").mkdir()
    with pytest.raises(FileNotFoundError, match="scores"):
        read_table(spark, str(tmp_path), "scores")
    assert read_table(spark, str(tmp_path), "match_ledger", missing_ok=True).isEmpty()


def test_missing_column_raises_instead_of_reading_nulls(spark, table, tmp_path):
    table("scores", {}).drop("total_runs").write.parquet(
        str(tmp_path / "scores.parquet")
    )
    table("balls", {}).drop("over_num").write.parquet(str(tmp_path / "balls.parquet"))
    with pytest.raises(MissingColumnsError, match="total_runs"):
        read_table(spark, str(tmp_path), "scores")
    with pytest.raises(MissingColumnsError, match="over_num"):
        delivery_metrics(read_table(spark, str(tmp_path), "balls"))


def test_csv_export_round_trips_special_characters(table, warehouse):
    texts = [
        " pad ",
        'say "hi", \\',
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
        '""',
        "é𝔸",
        "\\N",
    ]
    overs = table("overs", *({"bowler_for_row": text} for text in [*texts, "", None]))
    export = warehouse.export("overs")
    export.replace(overs.limit(1))
    export.replace(overs.withColumn("round", F.col("row_id").cast("int")).coalesce(1))
    assert collect_column(export.read(), "bowler_for_row", "round") == [
        *texts,
        None,
        None,
    ]

    (folder,) = export.folders()
    (file,) = Path(folder.removeprefix("file:")).glob("*.csv")
    lines = file.read_text().splitlines()
    assert lines[0].startswith(
        "round,grade,matchup,opposition,current_batting,over_num,"
    )
    assert lines[-2:] == ["9,1st,AAA vs BBB,,,,,,", "10,1st,AAA vs BBB,,,,,,"]


def test_appending_many_batches_does_not_scan_existing_rows(spark, table, warehouse):
    def make_csv_files(file_ids, n_records):
        content = SCORES_HEADER + "\n1,1st,m,B,A,1,9" * n_records
        fields = {"file_name": "scores.csv", "tab": "scores", "content": content}
        return table(
            "csv_files", *({"file_id": file_id, **fields} for file_id in file_ids)
        )

    csv_loads.append_batches(make_csv_files(range(0, 3000, 30), 1000), warehouse)
    incoming_files = make_csv_files(range(3000), 1)
    with fail_before_write("ledgers/scores"):
        csv_loads.append_batches(incoming_files, warehouse)
    assert (
        rows_read(spark, lambda: csv_loads.append_batches(incoming_files, warehouse))
        < 15_000
    )
    assert warehouse.table("appended/scores").read().count() == 100_000 + 2900


def test_large_csv_preserves_row_order_across_splits(spark, tmp_path):
    lines = [f'1,1st,"A, B",B,A,{runs},9d' for runs in range(3000)]
    lines[1500:1500] = ["", SCORES_HEADER]
    (tmp_path / "scores.csv").write_text(
        "\r\n".join([SCORES_HEADER, *lines]), "utf-8-sig"
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    scores = read_table(session, str(tmp_path), "scores")
    assert scores.rdd.getNumPartitions() > 5
    assert collect_column(scores, "total_runs", "row_id") == list(range(3000))
    assert scores.select("matchup", "total_wickets").distinct().collect() == [
        ("A, B", "9d")
    ]


def test_balls_csv_is_treated_as_reverse_chronological(spark, tmp_path):
    header = (
        "round,grade,matchup,current_batting,over_num,runs,wides,noballs,byes,legbyes"
    )
    lines = [f"{header},wicket_flag", "1,1st,m,A,1,6,,,,,0", "1,1st,m,A,1,1,,,,,0"]
    (tmp_path / "balls.csv").write_text("\n".join(lines))
    metrics = delivery_metrics(read_table(spark, str(tmp_path), "balls"))
    assert collect_column(metrics, "total_score", "ball_seq") == [1, 7]


def test_balls_csv_accepts_column_aliases_and_missing_extras(
    spark, tmp_path, warehouse
):
    lines = ["matchup,batting_team,over,wicket,runs", "m,A,x,1,6", "m,A,1,0,1"]
    (tmp_path / "balls.csv").write_text("\n".join(lines))
    metrics = delivery_metrics(read_table(spark, str(tmp_path), "balls")).orderBy(
        "ball_seq"
    )
    assert metrics.select("total_score", "wickets_down").collect() == [(1, 0), (7, 1)]

    files = ingest_files(warehouse, f"{tmp_path}/balls.csv")
    assert csv_loads.load(files, warehouse, "deliveries").orderBy(
        "ball_seq"
    ).collect() == [
        (1, 3, 1, None, None, "m", "A", 1, 1, 0, 0, 0, 0, 0),
        (1, 2, 2, None, None, "m", "A", -1, 6, 0, 0, 0, 0, 1),
    ]


def test_innings_order_follows_file_order(spark, tmp_path):
    header = "round,grade,matchup,opposition,current_batting,over_num,bowler_for_row,runs,wickets"
    lines = [
        header,
        "1,1st,m,A,Z,2,x,4,0",
        "1,1st,m,A,Z,1,x,3,0",
        "1,1st,m,Z,A,1,y,5,0",
    ]
    (tmp_path / "overs.csv").write_text("\n".join(lines))
    overs = inplay_features(read_table(spark, str(tmp_path), "overs"), by_play=True)
    assert collect_column(overs, "innings", "row_id") == [1, 1, 2]
    assert set(collect_column(overs, "target_runs")) == {7}


def test_invalid_csv_raises_instead_of_returning_partial_data(spark, tmp_path):
    (tmp_path / "scores.csv").write_text(f"{SCORES_HEADER}\n1,1st\n")
    (tmp_path / "overs.csv").write_text(f"{SCORES_HEADER}\n")
    with pytest.raises(PySparkException, match="Malformed line"):
        read_table(spark, str(tmp_path), "scores").collect()
    with pytest.raises(MissingColumnsError, match="over_num"):
        read_table(spark, str(tmp_path), "overs")


def test_files_are_appended_once_and_invalid_input_is_quarantined(
    spark, tmp_path, warehouse
):
    def write_and_append(file_name, content):
        (tmp_path / file_name).write_text(content)
        ingest_files(warehouse, f"{tmp_path}/*.csv", "scores")
        files = read_table(spark, warehouse.root, "csv_files")
        return files, sorted(
            collect_column(csv_loads.append_batches(files, warehouse), "runs")
        )

    assert write_and_append("a.csv", f'{SCORES_HEADER}\n1,1st,m,B,A,7,1\n1,"cut\n1,2')[
        1
    ] == [7]
    assert write_and_append(
        "b.csv", f"{SCORES_HEADER}\n1,1st,m,B,A,7,1\n1,1st,m,B,A,7,1"
    )[1] == [7, 14]
    files, runs = write_and_append(
        "c.csv", "round,grade,matchup,opposition,batting_team\n"
    )
    assert runs == [7, 14]
    assert len(warehouse.within("appended").table("scores").folders()) == 2

    quarantined_df = csv_loads.quarantine(files, warehouse, "scores").orderBy(
        "file_name", "line_no"
    )
    assert quarantined_df.select(
        "file_name", "line_no", "reason", "missing"
    ).collect() == [
        ("a.csv", 3, "unclosed_quote", None),
        ("a.csv", 4, "wrong_field_count", None),
        ("c.csv", None, "missing_columns", "total_runs, total_wickets"),
    ]


def test_overwritten_exports_are_ingested_exactly_once_after_failure(
    tmp_path, warehouse
):
    folder = tmp_path / "club exports"
    (folder / "north").mkdir(parents=True)

    def write_and_ingest(path, runs):
        content = f"{SCORES_HEADER}\n1,1st,m,B,A,{runs},9\nbad line" if runs else ""
        (folder / path).write_text(content)
        return csv_loads.ingest_folder(str(folder), warehouse)

    (folder / "overs.csv").write_text("")
    with fail_before_write("csv_deliveries"):
        write_and_ingest("scores.csv", 7)
    write_and_ingest("scores.csv", 8)
    write_and_ingest("scores.csv", 7)
    deliveries = write_and_ingest("north/scores.csv", 7).orderBy("run_no", "path")
    assert deliveries.drop("delivery_id").collect() == [
        ("overs.csv", 1, "overs", "empty", 0, 0),
        ("scores.csv", 1, "scores", "ok", 1, 7),
        ("scores.csv", 2, "scores", "ok", 1, 8),
        ("scores.csv", 3, "scores", "ok", 1, 7),
        ("north/scores.csv", 4, "scores", "ok", 1, 7),
    ]
    assert collect_column(deliveries, "run_no", "delivery_id") == [1, 1, 2, 3, 4]
    assert warehouse.table("quarantine/received").read().count() == 5
