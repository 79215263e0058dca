"""Odd inputs, other time zones and repeated runs. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import subprocess
import sys

from staffline.operators import messages as msg
from staffline.plans import daily, staff
from staffline.sources import feeds

NOON = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)


def records(spark, values):
    return spark.createDataFrame([(v.encode(), NOON) for v in values], "value binary, timestamp timestamp")


def test_only_whole_objects_with_a_text_message_are_parsed(spark):
    good = ['{"sender":"1","receiver":2,"message":"hi"}', '{"x":[1],"message":"","receiver":" 3 ","sender":4.7}']
    bad = [
        '{"sender":1,"receiver":2,"message":123}', '{"sender":1,"receiver":2,"message":true}', '{"sender":1,"receiver":2,"message":{"a":1}}',
        good[0] + " junk", f"{good[0]},{good[0]}", good[0][:-1], '"text"', "", '{"sender":1,"receiver":2,"message":null}',
    ]
    rows = msg.parse_records(records(spark, good + bad)).select("sender_id", "receiver_id", "msg_text").collect()
    assert [tuple(r) for r in rows] == [(1, 2, "hi"), (4, 3, "")]


def test_one_odd_object_does_not_lose_its_file(spark):
    body = '[{"sender":"1","sender":"2","message":"x"}, {"sender":1.5,"receiver":"a","message":null}]'
    outbox = spark.createDataFrame([("a", NOON, body), ("b", NOON, '[{"sender":')], "file_name string, file_time timestamp, body string")
    sent = [json.loads(r.value) for r in msg.encode_messages(outbox).collect()]
    assert sent == [{"sender": "2", "receiver": None, "message": "x"}, {"sender": 1.5, "receiver": "a", "message": None}]
    assert [(r.position, r.sender, r.message) for r in msg.read_message_files(outbox).collect()] == [(0, "2", "x"), (1, "1.5", None)]
    assert [r.file_name for r in msg.unreadable_files(outbox).collect()] == ["b"]


def test_arrival_windows_are_in_utc_wherever_the_driver_runs():
    code = "import datetime as d; from staffline.sources.feeds import window_bounds as w; print([x.timestamp() for x in w(d.date(2024, 3, 1))])"
    found = subprocess.run([sys.executable, "-c", code], env={**os.environ, "TZ": "America/New_York"}, capture_output=True, text=True, check=True)
    assert json.loads(found.stdout.splitlines()[-1]) == [1709251200.0, 1709276400.0]
    assert feeds.window_bounds(dt.date(2024, 3, 1))[0].utcoffset() == dt.timedelta(0)


def test_a_rerun_that_finds_nothing_empties_its_day(spark, tmp_path):
    day, schema = dt.date(2024, 3, 1), "file_name string, file_time timestamp, name string, age string, emp_id string"
    early = dt.datetime(2024, 3, 1, 3, tzinfo=dt.timezone.utc)
    for k, rows in enumerate([[("f", early, "Ann", "30", "7")], []]):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"in{k}" / "staff_feed.parquet"))
        daily.load_employees_day(spark, str(tmp_path / f"in{k}"), str(tmp_path / "out"), day)
        assert daily.stored_employees(spark, str(tmp_path / "out")).count() == len(rows)


def test_loading_a_yearly_file_again_adds_nothing(spark, root, tmp_path):
    for load in (staff.load_quotas, staff.load_holidays):
        first, again = (load(spark, f"{root}/sf0.001", str(tmp_path / "t")).count() for _ in range(2))
        assert first == again > 0


def test_csv_columns_are_bound_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name,age,emp_id\nAnn,30,7\n")
    (tmp_path / "b c.csv").write_text("emp_id,name,age\n8,bob,41\n")
    (tmp_path / "d.csv").write_text("emp_id,name\n9,\"Li, Wei\"\n")
    rows = feeds.read_csv(spark, str(tmp_path)).select("emp_id", "name", "age").collect()
    assert sorted(map(tuple, rows)) == [("7", "Ann", "30"), ("8", "bob", "41"), ("9", "Li, Wei", None)]


def test_odd_csv_files(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'emp_id,name,extra\r\n007,"two\r\nlines ""x""",\r\n"",TRUE,1.50\r\n')
    (tmp_path / "b.csv").write_text("")
    (tmp_path / "c.csv").write_text("name,emp_id\n")
    rows = feeds.read_csv(spark, str(tmp_path), ["emp_id", "name", "extra", "none"]).drop("file_name", "file_time").collect()
    assert sorted(map(tuple, rows), key=str) == [("007", 'two\nlines "x"', None, None), (None, "TRUE", "1.50", None)]


def test_leave_survives_a_year_without_files(spark, tmp_path):
    days = [dt.datetime(2022, 12, 15, 3, tzinfo=dt.timezone.utc), dt.datetime(2024, 1, 3, 3, tzinfo=dt.timezone.utc)]
    rows = [("a", days[0], "1", "2024-05-02", "ACTIVE"), ("a", days[0], "1", "2022-12-20", "ACTIVE"), ("b", days[1], "2", "2024-02-01", "ACTIVE")]
    spark.createDataFrame(rows, "file_name string, file_time timestamp, emp_id string, date string, status string").write.parquet(f"{tmp_path}/in/leave_feed.parquet")
    for at in days:
        daily.load_leave_day(spark, f"{tmp_path}/in", f"{tmp_path}/out", at.date())
    stored = daily.stored_leave(spark, f"{tmp_path}/out", days[1].date()).collect()
    assert sorted((r.emp_id, str(r.date), r.stored_in) for r in stored) == [
        (1, "2022-12-20", "archive"), (1, "2024-05-02", "leave"), (2, "2024-02-01", "leave"),
    ]
