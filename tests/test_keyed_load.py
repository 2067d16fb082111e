"""The load under keys and references, and the load workbook by workbook."""

import collections
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import canonical, duckdb_rows
from vaxflow.plans import increments, keyed_load, load
from vaxflow.plans.clean import DIAGNOSIS_DATE_REPAIR_SQL
from vaxflow.schema import CLEAN_TABLES, FOREIGN_KEYS, PRIMARY_KEYS, RAW_SCHEMAS, RAW_TABLES
from vaxflow.sources.raw import RawSchemaError, read_raw
from vaxflow.sources.tables import SavedTables


def judge_one_by_one(base):
    """The outcome of every raw row, taken one after another, parents first."""
    taken, counts = {}, {}
    for table in keyed_load.parents_first():
        source = DIAGNOSIS_DATE_REPAIR_SQL if table == "diagnosis" else f"SELECT * FROM {table}"
        columns, rows = duckdb_rows(base, source)
        key, n = PRIMARY_KEYS.get(table, ()), collections.Counter()
        parents = [(cols, {tuple(r[c] for c in pcols) for r in taken[parent]}) for child, cols, parent, pcols in FOREIGN_KEYS if child == table]
        taken[table], keys = [], set()
        for row in (dict(zip(columns, r)) for r in rows):
            values = tuple(row[k] for k in key)
            if None in values:
                n["null_key"] += 1
            elif any(None not in (v := tuple(row[c] for c in cols)) and v not in known for cols, known in parents):
                n["orphan"] += 1
            elif key and values in keys:
                n["repeated"] += 1
            else:
                n["accepted"] += 1
                keys.add(values)
                taken[table].append(row)
        counts[table] = tuple(n[k] for k in ("accepted", "null_key", "orphan", "repeated"))
    return counts


@pytest.fixture(scope="module")
def loaded(spark, odd):
    out = tempfile.mkdtemp(prefix="keyed-")
    counts = {r.table: tuple(r)[1:] for r in keyed_load.keyed_campaign_load(spark, odd, out).collect()}
    return counts, SavedTables(spark, out)


def test_outcomes_equal_one_by_one_judging(loaded, odd):
    assert loaded[0] == judge_one_by_one(odd)


def test_rejected_rows_are_in_quarantine(spark, loaded, odd):
    counts, saved = loaded
    rows = {(r.table, r.reason): r.n for r in saved.read("quarantine").groupBy("table", "reason").agg(F.sum("rows").alias("n")).collect()}
    expected = {(t, reason): n for t, c in counts.items() for reason, n in zip(("null_key", "orphan", "repeated"), c[1:]) if n}
    assert rows == expected
    assert {t: sum(c) for t, c in counts.items()} == {t: read_raw(spark, odd, t).count() for t in RAW_TABLES}


def test_clean_tables_obey_keys_and_references(loaded):
    counts, saved = loaded
    t = {name: saved.read(name) for name in CLEAN_TABLES}
    assert t["vaccinepatients"].count() == counts["vaccinepatients"][0] == t["vaccinepatients"].select("date", "location", "patient").distinct().count()
    events = t["vaccinations"].select("date", F.col("station").alias("location"))
    assert t["vaccinepatients"].join(events, ["date", "location"], "left_anti").isEmpty()
    assert t["workon"].join(t["shifts"], "shiftid", "left_anti").isEmpty() and t["workon"].count() == counts["shifts"][0]


def test_nothing_is_written_without_all_tables(spark, small):
    base, out = tempfile.mkdtemp(prefix="raw-"), tempfile.mkdtemp(prefix="keyed-")
    for name in RAW_TABLES[1:]:
        os.symlink(os.path.join(small, f"{name}.parquet"), os.path.join(base, f"{name}.parquet"))
    with pytest.raises(RawSchemaError):
        keyed_load.keyed_campaign_load(spark, base, out)
    assert not os.listdir(out)


def workbooks(spark, base, seed):
    """Three folders that share out the rows of all tables."""
    root = tempfile.mkdtemp(prefix="workbooks-")
    for name in RAW_TABLES:
        for i, part in enumerate(read_raw(spark, base, name).coalesce(1).randomSplit([1.0, 1.0, 1.0], seed=seed)):
            part.write.parquet(os.path.join(root, str(i), f"{name}.parquet"))
    return [os.path.join(root, str(i)) for i in range(3)]


def without_ids(saved, read):
    """All clean tables, with stations and weekdays in place of shift ids."""
    t = {name: read(saved, name) for name in CLEAN_TABLES}
    for name in ("workon", "vaccinations"):
        shifts = t["shifts"].select(F.col("station").alias("s"), F.col("weekday").alias("w"), "shiftid")
        t[name] = t[name].join(shifts, "shiftid", "left").drop("shiftid")
    t["shifts"] = t["shifts"].drop("shiftid")
    return {name: canonical(df.collect()) for name, df in t.items()}


def test_workbooks_in_any_order_equal_one_load(spark, small, monkeypatch):
    first, second, third = workbooks(spark, small, 3)
    out, whole = tempfile.mkdtemp(prefix="running-"), tempfile.mkdtemp(prefix="whole-")
    saved = SavedTables(spark, out)
    increments.add_workbook(spark, third, out)
    ids = {(r.station, r.weekday): r.shiftid for r in increments.stored_table(saved, "shifts").collect()}
    write = SavedTables.write

    def stop_at_events(self, table, df, label=None):
        if table == "vaccinations":
            raise KeyboardInterrupt
        return write(self, table, df, label)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(SavedTables, "write", stop_at_events)
        increments.add_workbook(spark, first, out)
    for workbook in (second, first, third):
        counts = increments.add_workbook(spark, workbook, out)
    assert canonical(counts.collect()) == canonical(load.campaign_load(spark, small, whole).collect())
    assert without_ids(saved, increments.stored_table) == without_ids(SavedTables(spark, whole), SavedTables.read)
    later = increments.stored_table(saved, "shifts").collect()
    assert sorted(r.shiftid for r in later) == list(range(len(later)))
    assert ids.items() <= {(r.station, r.weekday): r.shiftid for r in later}.items()


def test_doses_move_only_to_meet_their_parents(spark, small, monkeypatch):
    monkeypatch.setattr(keyed_load, "small_side", lambda df: df)
    accepted = {name: read_raw(spark, small, name) for name in ("patients", "vaccinations")}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        judged = keyed_load.judge_rows(read_raw(spark, small, "vaccinepatients"), "vaccinepatients", accepted)
        plan = judged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # Both sides of the two lookups, and nothing for equal rows or keys.
    assert plan.count("Exchange hashpartitioning") == 4
