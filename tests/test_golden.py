"""Hand-worked cases on small made-up rows, one rule at a time."""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staffline.functions import columns as C
from staffline.operators import leave as lv
from staffline.operators import messages as msg
from staffline.operators import periods as pr
from staffline.operators import strikes as st
from staffline.sources import feeds

D = dt.date


def test_lenient_casts_and_dates(spark):
    df = spark.createDataFrame([(" 12 ",), ("25.7",), ("x",), ("",), (None,), ("E123",)], "s string")
    got = [r[0] for r in df.select(C.lenient_integer("s", "int")).collect()]
    assert got == [12, 25, None, None, None, None]
    epochs = spark.createDataFrame([("0",), ("86399",), ("86400",), ("-1",), ("1704067200",)], "s string")
    got = [r[0] for r in epochs.select(C.period_date("s")).collect()]
    assert got == [None, None, D(1970, 1, 2), D(1969, 12, 31), D(2024, 1, 1)]
    dates = spark.createDataFrame([("2024-02-30",), ("2024/03/05",), ("tomorrow",), ("2024-03-05",)], "s string")
    assert [r[0] for r in dates.select(C.parse_iso_date("s")).collect()] == [None, None, None, D(2024, 3, 5)]


def test_salary_rounding(spark):
    df = spark.createDataFrame([("1500.50",), (" 1200",), ("n/a",), ("12345678901",), ("60300.40",)], "s string")
    whole = [r[0] for r in df.select(C.lenient_decimal("s")).collect()]
    assert whole == [Decimal(1501), Decimal(1200), None, None, Decimal(60300)]
    cents = [r[0] for r in df.select(C.lenient_decimal("s", 12, 2)).collect()]
    assert cents[0] == Decimal("1500.50") and cents[4] == Decimal("60300.40")


def test_arrival_window_bounds(spark):
    times = [
        dt.datetime(2024, 3, 1, 23, 59, 59),
        dt.datetime(2024, 3, 2, 0, 0, 0),
        dt.datetime(2024, 3, 2, 7, 0, 0),
        dt.datetime(2024, 3, 2, 7, 0, 1),
    ]
    feed = spark.createDataFrame([(f"f{i}", t) for i, t in enumerate(times)], "file_name string, file_time timestamp")
    runs = feeds.with_run_day(feed, D(2024, 3, 1), D(2024, 3, 2))
    assert sorted(r.file_name for r in runs.collect()) == ["f1", "f2"]
    assert sorted(r.file_name for r in feeds.arrivals(feed, D(2024, 3, 2)).collect()) == ["f1", "f2"]
    newest = feeds.newest_file_rows(feed)
    assert [r.file_name for r in newest.collect()] == ["f3"]


HISTORY_SCHEMA = "emp_id bigint, designation string, start_date date, end_date date, salary decimal(10,0), status string, processed_date date"


def _raw_periods(spark, rows, day):
    df = spark.createDataFrame(rows, "emp_id string, designation string, start_date string, end_date string, salary string")
    return pr.top_salary_per_period(pr.typed_periods(df.withColumn("run_day", F.lit(day))))


def test_history_merge_example(spark):
    start = D(2023, 1, 1)
    history = spark.createDataFrame(
        [(1, "Dev", start, None, Decimal(1000), "ACTIVE", start), (2, "QA", start, None, Decimal(900), "ACTIVE", start)],
        HISTORY_SCHEMA,
    )
    batch = _raw_periods(
        spark,
        [("1", "Lead", "1704067200", "0", "1500.50"), ("1", "Dev", "1704067200", "", "1200"), ("3", "Dev", "1672531200", "1704067200", "800")],
        D(2024, 1, 1),
    )
    merged = pr.merge_day(history, batch)
    got = sorted((r.emp_id, r.designation, r.start_date, r.end_date, r.salary, r.status) for r in merged.collect())
    assert got == [
        (1, "Dev", start, D(2024, 1, 1), Decimal(1000), "INACTIVE"),
        (1, "Lead", D(2024, 1, 1), None, Decimal(1501), "ACTIVE"),
        (2, "QA", start, None, Decimal(900), "ACTIVE"),
        (3, "Dev", start, D(2024, 1, 1), Decimal(800), "INACTIVE"),
    ]
    counts = {r.designation: r.active_employee_count for r in pr.active_headcount(merged).collect()}
    assert counts == {"Lead": 1, "QA": 1}
    # the same two loads through the one-pass form
    first = history.unionByName(batch.limit(0))
    one_pass = pr.merge_history(first.unionByName(batch))
    assert sorted(tuple(r) for r in one_pass.select(*pr.HISTORY_COLUMNS).collect()) == sorted(
        tuple(r) for r in merged.select(*pr.HISTORY_COLUMNS).collect()
    )


def test_as_written_delete_erases_tied_periods(spark):
    day1, day2 = D(2024, 1, 1), D(2024, 1, 2)
    row = ("3", "Dev", "1672531200", "1704067200", "800")
    batches = _raw_periods(spark, [row], day1).unionByName(_raw_periods(spark, [row], day2))
    assert pr.merge_history_as_written(batches).count() == 0
    assert pr.merge_history(batches).count() == 1


def _leave_runs(spark, rows):
    df = spark.createDataFrame(rows, "emp_id string, date string, status string, run_day date")
    return lv.clean_leave(df.withColumn("file_name", F.lit("f")).withColumn("file_time", F.current_timestamp()))


def test_leave_status_preference_and_archive(spark):
    d1, d2 = D(2024, 7, 1), D(2024, 7, 2)
    runs = _leave_runs(
        spark,
        [
            ("1", "2024-08-01", "CANCELLED", d1),
            ("1", "2024-08-01", "ACTIVE", d1),
            ("1", "2024-08-01", "PENDING", d1),
            ("2", "2024-08-02", "ACTIVE", d1),
            ("2", "2024-08-02", "CANCELLED", d2),
            ("3", "2023-12-29", "ACTIVE", d1),
            ("3", "2023-12-29", "ACTIVE", d1),
            ("4", "2025-01-02", "ACTIVE", d1),
            ("4", None, "ACTIVE", d1),
        ],
    )
    stored = sorted((r.emp_id, str(r.date), r.status, r.stored_in) for r in lv.stored_leave(runs, d2).collect())
    assert stored == [
        (1, "2024-08-01", "ACTIVE", "leave"),
        (2, "2024-08-02", "ACTIVE", "leave"),
        (2, "2024-08-02", "CANCELLED", "leave"),
        (3, "2023-12-29", "ACTIVE", "archive"),
        (3, "2023-12-29", "ACTIVE", "archive"),
        (4, "2025-01-02", "ACTIVE", "leave"),
    ]
    superseded = {(r.emp_id, r.status) for r in lv.superseding_live_leave(runs, d2).collect()}
    assert (2, "CANCELLED") in superseded and (2, "ACTIVE") not in superseded
    cancelled_first = {(r.emp_id, r.status) for r in lv.live_leave(runs, d2, prefer=lv.CANCELLED).collect()}
    assert (1, "CANCELLED") in cancelled_first


def test_heavy_leave_threshold(spark):
    as_of = D(2024, 7, 1)
    holidays = spark.createDataFrame(
        [(D(2024, 1, 26),), (D(2024, 8, 15),), (D(2024, 10, 12),), (D(2024, 12, 25),)], "date date"
    )
    days = spark.createDataFrame([(as_of,)], "as_of date")
    wd = lv.working_days_by_date(holidays, days).first()
    assert (wd.days_in_year, wd.weekend_days, wd.upcoming_holidays, wd.working_days) == (366, 104, 2, 260)
    start = D(2024, 1, 1)
    rows = [(1, start + dt.timedelta(days=i), "ACTIVE") for i in range(21)]
    rows += [(2, start + dt.timedelta(days=i), "ACTIVE") for i in range(20)]
    rows += [(2, start, "ACTIVE")]  # a repeat does not add a distinct day
    live = spark.createDataFrame(rows, "emp_id bigint, date date, status string")
    got = {r.emp_id: r.upcoming_leaves for r in lv.heavy_leave(live, holidays, as_of).collect()}
    assert got == {1: 21}


def test_quota_usage_boundaries(spark):
    as_of = D(2024, 7, 1)
    live = spark.createDataFrame(
        [(1, D(2024, 2, i + 1), "ACTIVE") for i in range(16)] + [(2, D(2024, 2, i + 1), "ACTIVE") for i in range(17)]
        + [(3, D(2024, 2, 1), "ACTIVE")],
        "emp_id bigint, date date, status string",
    )
    quotas = spark.createDataFrame(
        [(1, 20, 2024), (2, 20, 2024), (3, 0, 2024), (1, 10, 2023)], "emp_id bigint, leave_quota int, year int"
    )
    got = sorted((r.emp_id, r.leave_quota, r.percentage_used) for r in lv.quota_usage(live, quotas, as_of).collect())
    assert got == [(1, 10, 160.0), (2, 20, 85.0)]
    got = sorted((r.emp_id, r.percentage_used) for r in lv.quota_usage(live, quotas, as_of, match_year=True).collect())
    assert got == [(2, 85.0)]


def _records(spark, values):
    rows = [(None if v is None else bytearray(v.encode("utf-8")), dt.datetime(2024, 1, 1, 9, i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value binary, timestamp timestamp")


def test_flag_tokens_and_dropped_records(spark):
    lists = spark.createDataFrame(
        [("marked", "m.json", json.dumps(["bad", "rude", "bad", " bad"])), ("vocab", "v.json", json.dumps(["bad", "fine"]))],
        "list_name string, file_name string, body string",
    )
    words = msg.flag_words(lists)
    assert [r.word for r in words.collect()] == ["bad"]
    texts = ["so bad", "bad bad", "so\tbad", "so bad", "so　bad", "Bad", "bad!", "badge", "rude", ""]
    values = [json.dumps({"sender": 7, "receiver": " 8 ", "message": t}) for t in texts]
    # made-up malformed records: each must be dropped
    values += ['{"sender": "7", "receiver": "8", "mess', json.dumps({"sender": "abc", "receiver": "8", "message": "bad"}),
               json.dumps({"sender": "7", "message": "bad"}), json.dumps({"sender": "7", "receiver": "8", "message": None})]
    moderated = msg.moderate(msg.parse_records(_records(spark, values)), words)
    got = [(r.msg_text, r.is_flagged) for r in moderated.orderBy("msg_timestamp").collect()]
    assert got == [(t, i < 5) for i, t in enumerate(texts)]
    counts = msg.daily_strike_counts(moderated).collect()
    assert [(r.employee_id, r.strike_count) for r in counts] == [(7, 5)]


def _state(spark, counts, as_of, salary=Decimal(1000)):
    day_counts = spark.createDataFrame(
        [(7, d, k, dt.datetime.combine(d, dt.time(12))) for d, k in counts],
        "employee_id bigint, day date, strike_count bigint, last_strike_at timestamp",
    )
    roles = spark.createDataFrame([(7, salary)], "emp_id bigint, salary decimal(10,0)")
    return st.replay(day_counts, roles, D(2024, 1, 1), as_of)


def test_strike_pay_cooldown_and_ladder(spark):
    jan1 = D(2024, 1, 1)
    ledger = st.ledger_of(_state(spark, [(jan1, 2)], jan1)).first()
    assert (ledger.strike_count, ledger.new_salary) == (2, Decimal("810.00"))
    ladder = st.ladder_of(_state(spark, [(jan1, 2)], jan1)).first()
    assert (ladder.sc_1, ladder.sc_2, ladder.sc_3) == (Decimal("900.00"), Decimal("810.00"), Decimal("0.00"))
    day30 = D(2024, 1, 31)
    ledger = st.ledger_of(_state(spark, [(jan1, 2)], day30)).first()
    assert (ledger.strike_count, ledger.new_salary, ledger.last_strike_date) == (1, Decimal("900.00"), dt.datetime(2024, 1, 31))
    assert st.ladder_of(_state(spark, [(jan1, 2)], day30)).first().sc_2 is None
    assert st.ladder_of(_state(spark, [(jan1, 2)], day30 + dt.timedelta(days=1))).first().sc_2 == Decimal("0.00")
    assert st.ledger_of(_state(spark, [(jan1, 2)], D(2024, 3, 1))).count() == 0
    kept = st.ledger_of(_state(spark, [(jan1, 2), (day30, 1)], day30)).first()
    assert (kept.strike_count, kept.new_salary) == (3, Decimal("729.00"))
    ended = st.outcomes(_state(spark, [(jan1, 9), (D(2024, 1, 5), 1)], D(2024, 6, 30))).first()
    assert (ended.terminated_on, ended.strike_count, ended.new_salary) == (D(2024, 1, 5), 10, None)


def test_exact_decimal_pay(spark):
    df = spark.createDataFrame([(Decimal("1001.05"), 1)], "s decimal(10,2), n int")
    assert df.select(C.apply_penalty("s", "n")).first()[0] == Decimal("900.95")
    pay = [df.select(C.apply_penalty(F.lit(Decimal(1000)), F.lit(k))).first()[0] for k in range(1, 10)]
    assert [str(p) for p in pay] == ["900.00", "810.00", "729.00", "656.10", "590.49", "531.44", "478.30", "430.47", "387.42"]


@pytest.mark.parametrize("body", ['[{"sender": 12, "receiver": "3"}, {"sender": "a", "message": "hi"}]'])
def test_message_files_and_topic_records(spark, body):
    outbox = spark.createDataFrame([("f", body)], "file_name string, body string")
    rows = [tuple(r) for r in msg.read_message_files(outbox).collect()]
    assert rows == [("f", 0, "12", "3", None), ("f", 1, "a", None, "hi")]
    values = [json.loads(r.value) for r in msg.encode_messages(outbox).collect()]
    assert values == [{"sender": 12, "receiver": "3", "message": None}, {"sender": "a", "receiver": None, "message": "hi"}]


def test_landing_file_listing(spark, tmp_path):
    for i, name in enumerate(["a.csv", "b.csv"]):
        p = tmp_path / name
        p.write_text("emp_id\n1\n")
        os.utime(p, (1_700_000_000 + i, 1_700_000_000 + i))
    listed = feeds.list_landing_files(spark, str(tmp_path))
    assert listed.count() == 2
    assert feeds.newest_landing_file(spark, str(tmp_path)).first().file_name.endswith("b.csv")
