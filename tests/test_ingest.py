"""Delivered CSV feeds: parsing, validation, round trip and alerts."""

import pytest

from tests.compare import assert_same_rows, duck
from vitalwatch.sources import csv_feed


def test_line_rules_on_hand_built_lines(spark):
    # Made-up delivered lines covering each malformation the parser must absorb.
    rows = [
        ("f.csv", 1, "TIMESTAMP,PATIENT_ID,hr"),
        ("f.csv", 2, "2024-01-15 08:00:00,P001,72,98,36.6,120,80,No,None,Normal"),
        ("f.csv", 3, "2024-01-15T08:00:01.5, p001 ,72.0,98%,36,120,80,No,\"Fever, low\",Normal"),
        ("f.csv", 4, ""),
        ("f.csv", 5, "bad,P002,--,,36.6,120"),
        ("f.csv", 6, "2024-01-15 08:00:02,P003,80,97,36,6,121,81,No,None,Normal"),
        ("f.csv", 7, ",P004,+70,95,.5,1,2,Yes,\"say \"\"hi\"\"\",High"),
        ("f.csv", 8, "15/01/2024 08:00,P005,70,95,36.5,1,2,No,x,Low"),
    ]
    lines = spark.createDataFrame(rows, "source_file string, line_no int, line string")
    got = {r["line_no"]: r for r in csv_feed.parse_lines(lines).collect()}
    assert sorted(got) == [2, 3, 5, 6, 7, 8]
    assert got[2]["heart_rate"] == 72 and got[2]["temperature"] == 36.6
    assert str(got[3]["timestamp"]) == "2024-01-15 08:00:01.500000"
    assert got[3]["patient_id"] == " p001 " and got[3]["heart_rate"] is None and got[3]["spo2"] is None
    assert got[3]["temperature"] == 36.0 and got[3]["predicted_disease"] == "Fever, low"
    assert got[5]["timestamp"] is None and got[5]["heart_rate"] is None and got[5]["spo2"] is None
    assert got[5]["fall_detection"] is None
    assert got[6]["temperature"] == 36.0 and got[6]["bp_systolic"] == 6
    assert got[7]["timestamp"] is None and got[7]["heart_rate"] == 70 and got[7]["temperature"] == 0.5
    assert got[7]["predicted_disease"] == 'say "hi"'
    assert got[8]["timestamp"] is None
    checked = {r["line_no"]: r["problems"] for r in csv_feed.validate_lines(lines).collect()}
    assert checked[2] == []
    assert checked[3] == ["heart_rate", "spo2"]
    assert checked[5] == ["field_count", "timestamp", "heart_rate"]
    assert checked[6] == ["field_count"]
    assert checked[7] == ["timestamp_missing"]
    assert checked[8] == ["timestamp"]


def test_folder_of_files_reads_like_lines(spark, scratch):
    import os

    folder = os.path.join(scratch, "feed")
    os.makedirs(os.path.join(folder, "gw00"))
    with open(os.path.join(folder, "gw00", "a.csv"), "w") as fh:
        fh.write("timestamp,patient_id\n2024-01-15 08:00:00,P001,70\n\n2024-01-15 08:00:02,P002,71\n")
    rows = sorted(csv_feed.read_feed_files(spark, folder).collect(), key=lambda r: r["line_no"])
    assert [(r["source_file"], r["line_no"], r["patient_id"]) for r in rows] == [
        ("gw00/a.csv", 2, "P001"),
        ("gw00/a.csv", 4, "P002"),
    ]


def test_a_line_cut_off_inside_quotes_keeps_its_last_field_whole(spark):
    # Lines made up for the test.
    lines = ['a,"b, c', 'a,"b ""c"", d', '"a, b",c', 'a,"b"x,c', 'a,"']
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    got = [r[0] for r in df.orderBy("i").select(csv_feed.split_fields(df.line)).collect()]
    assert got == [["a", "b, c"], ["a", 'b "c", d'], ["a, b", "c"], ["a", '"b"x', "c"], ["a", ""]]


def test_exported_csv_files_stay_small(spark, scratch, monkeypatch):
    monkeypatch.setattr(csv_feed, "ROWS_PER_FILE", 10)
    csv_feed.write_readings_csv(spark.range(0, 35, 1, 1).selectExpr("id AS heart_rate"), f"{scratch}/out")
    assert spark.read.text(f"{scratch}/out").select("_metadata.file_name").distinct().count() == 4
