"""The dated history of the list, and the copies without deleted people, on made-up subscribers."""

from __future__ import annotations

import datetime as dt

import pytest

from listlens.operators.erasure import ADDRESS_COLUMNS, deleted_people, erase_deleted, without_people
from listlens.operators.history import list_on, read_history, take_in
from listlens.sources.storage import written_folders
from listlens.sources.tables import read_table
from tests.test_worked_examples import table

DAY = lambda d: dt.date(2026, 5, d)


def test_history_of_three_days(spark, tmp_path):
    out = str(tmp_path / "history")
    person = lambda email, state, **more: {"email": email, "state": state, **more}
    days = {
        1: [person("a", "Active"), person("b", None), person("c", "Active")],
        2: [person("a", "Active"), person("b", None, source="x"), person("d", "Active")],
        4: [person("a", "Unsubscribed"), person("b", None, source="x"), person("c", "Active")]}
    assert read_history(spark, out).collect() == []
    for day, rows in days.items():
        take_in(spark, table(spark, "subscribers", rows), DAY(day), out)
    # What a failed job leaves has no mark of success, and is not read.
    (tmp_path / "history" / "taken=2026-05-09-unfinished").mkdir()
    history = read_history(spark, out)
    assert sorted(((r.email, r.state, r.source, r.valid_from.day, r.valid_to and r.valid_to.day) for r in history.collect()), key=lambda v: (v[0], v[3])) == [
        ("a", "Active", None, 1, 4), ("a", "Unsubscribed", None, 4, None), ("b", None, None, 1, 2), ("b", None, "x", 2, None),
        ("c", "Active", None, 1, 2), ("c", "Active", None, 4, None), ("d", "Active", None, 2, 4)]
    for day, rows in days.items():
        assert sorted(list_on(history, DAY(day)).collect(), key=repr) == sorted(table(spark, "subscribers", rows).collect(), key=repr)
    assert list_on(history, DAY(3)).count() == 3
    take_in(spark, table(spark, "subscribers", days[4]), DAY(4), out)
    assert len(written_folders(spark, f"{out}/taken=*")) == 3
    with pytest.raises(ValueError, match="already goes to 2026-05-04"):
        take_in(spark, table(spark, "subscribers", []), DAY(3), out)
    take_in(spark, table(spark, "subscribers", []), DAY(5), out)
    assert read_history(spark, out).where("valid_to is null").count() == 0 and read_history(spark, out).count() == 7


def test_copies_lack_the_deleted_alone(spark, sf001, tmp_path):
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    went = {r.table_name: r for r in erase_deleted(spark, sf001, first).collect()}
    assert set(went) == set(ADDRESS_COLUMNS) and went["subscribers"].erased > 0
    for name in ADDRESS_COLUMNS:
        before, after = read_table(spark, sf001, name), read_table(spark, first, name)
        assert after.exceptAll(before).count() == 0 and after.count() == went[name].row_count - went[name].erased == before.count() - went[name].erased
    assert all(r.erased == 0 for r in erase_deleted(spark, first, second).collect())


def test_another_spelling_keeps_a_person(spark, tmp_path):
    source = tmp_path / "source"
    rows = {
        "subscribers": [{"email": e, "state": s} for e, s in [("Ann@a.example", "Deleted"), (" ann@a.example", None), ("bo@a.example", "Deleted"), (" ", "Deleted")]],
        "click_events": [{"email": e} for e in ("ANN@a.example", "BO@a.example ", "bo@a.example", None, "", "cy@a.example", "cy@a.example")]}
    for name in ADDRESS_COLUMNS:
        table(spark, name, rows.get(name, [])).write.parquet(str(source / f"{name}.parquet"))
    out = str(tmp_path / "out")
    went = {r.table_name: (r.row_count, r.erased) for r in erase_deleted(spark, str(source), out).collect()}
    assert went == {"subscribers": (4, 1), "click_events": (7, 2), "acquisitions": (0, 0), "click_totals": (0, 0), "quiz_responses": (0, 0)}


def test_rows_of_one_busy_mailbox_are_not_sorted(spark):
    people = deleted_people(table(spark, "subscribers", [{"email": "bo@a.example", "state": "Deleted"}]))
    clicks = table(spark, "click_events", [{"email": e} for e in ["scan@a.example"] * 50 + ["Bo@a.example"]])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = without_people(clicks, "email", people)
        assert "Sort" not in left._jdf.queryExecution().executedPlan().toString()
        assert left.count() == 50
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
