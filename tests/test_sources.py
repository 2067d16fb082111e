import os
import shutil
import tempfile

import pytest

from tests.conftest import canonical
from vaxflow.plans import load
from vaxflow.schema import CLEAN_TABLES, RAW_TABLES
from vaxflow.sources.jdbc import jdbc_options
from vaxflow.sources.raw import RawSchemaError, read_raw, workbook_ingest
from vaxflow.sources.tables import SavedTables


def test_workbook_ingest_counts(spark, small):
    rows = {r.table: (r.rows, r.columns) for r in workbook_ingest(spark, small).collect()}
    assert set(rows) == set(RAW_TABLES)
    assert rows["symptoms"] == (24, 2)


def _copy_tables(src, names):
    dst = tempfile.mkdtemp(prefix="raw-")
    for name in names:
        shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(dst, f"{name}.parquet"))
    return dst


def test_workbook_ingest_fails_on_missing_table(spark, small):
    base = _copy_tables(small, [t for t in RAW_TABLES if t != "symptoms"])
    with pytest.raises(RawSchemaError, match="symptoms"):
        workbook_ingest(spark, base)


def test_workbook_ingest_fails_on_wrong_type(spark, small):
    base = _copy_tables(small, [t for t in RAW_TABLES if t != "vaccinetype"])
    # A made-up vaccine type row whose dose count is text instead of a number.
    spark.createDataFrame([("V01", "x", "two", 1, 2)], "id string, name string, doses string, tempmin int, tempmax int") \
        .coalesce(1).write.parquet(os.path.join(base, "vaccinetype.parquet"))
    with pytest.raises(RawSchemaError, match="vaccinetype"):
        workbook_ingest(spark, base)


def test_workbook_ingest_fails_on_a_part_file_without_a_column(spark, small):
    base = _copy_tables(small, [t for t in RAW_TABLES if t != "symptoms"])
    symptoms, table = read_raw(spark, small, "symptoms"), os.path.join(base, "Symptoms.parquet")
    symptoms.coalesce(1).write.parquet(table)
    assert read_raw(spark, base, "symptoms", check=True).count() == symptoms.count()
    symptoms.select("name").coalesce(1).write.mode("append").parquet(table)
    with pytest.raises(RawSchemaError, match="criticality"):
        workbook_ingest(spark, base)


def unfinished(df, root, table):
    """A write that stopped before Spark called it complete, newer than all others."""
    path = os.path.join(root, table, "9-unfinished")
    df.write.parquet(path)
    os.remove(os.path.join(path, "_SUCCESS"))


def test_newest_complete_version_is_the_table(spark):
    root = tempfile.mkdtemp(prefix="tables-")
    saved = SavedTables(spark, root)
    assert (saved.write("t", spark.range(5)), saved.write("t", spark.range(3), label="a/b-c")) == (5, 3)
    unfinished(spark.range(100), root, "t")
    assert saved.read("t").count() == 3
    assert saved.read_all("t", spark.range(1).schema).count() == 8
    assert len(saved.versions("t", label="a/b-c")) == 1 and not saved.versions("t", label="c")
    assert not saved.has("u") and saved.read_all("u", spark.range(1).schema).isEmpty()


def test_load_writes_all_tables_and_resume_finishes(spark, small):
    out = tempfile.mkdtemp(prefix="load-")
    full = {r.table: r.rows for r in load.campaign_load(spark, small, out).collect()}
    assert set(full) == set(CLEAN_TABLES)
    raw = {r.table: r.rows for r in workbook_ingest(spark, small).collect()}
    assert full["transportationlog"] == raw["transportation_log"]
    assert full["workon"] == raw["shifts"]
    assert full["vaccinepatients"] == raw["vaccinepatients"]
    # a second load replaces rather than appends
    again = {r.table: r.rows for r in load.campaign_load(spark, small, out).collect()}
    assert again == full
    assert SavedTables(spark, out).read("vaccinepatients").count() == raw["vaccinepatients"]
    # a stopped load: only the first table written, plus an unfinished write
    stopped = tempfile.mkdtemp(prefix="stopped-")
    store = SavedTables(spark, stopped)
    store.write("manufacturer", SavedTables(spark, out).read("manufacturer"))
    unfinished(spark.range(7), stopped, "patients")
    resumed = {r.table: r.rows for r in load.load_resume_after_stop(spark, small, stopped).collect()}
    assert resumed == full
    for name in CLEAN_TABLES:
        assert canonical(store.read(name).collect()) == canonical(SavedTables(spark, out).read(name).collect())
    # resuming a finished load changes nothing
    before = [store.versions(name) for name in CLEAN_TABLES]
    load.load_resume_after_stop(spark, small, stopped)
    assert [store.versions(name) for name in CLEAN_TABLES] == before


def test_stopped_rerun_over_changed_tables_equals_a_fresh_load(spark, small, monkeypatch):
    changed = _copy_tables(small, [t for t in RAW_TABLES if t != "manufacturer"])
    spark.read.parquet(os.path.join(small, "manufacturer.parquet")).limit(1).write.parquet(os.path.join(changed, "manufacturer.parquet"))
    out, fresh = tempfile.mkdtemp(prefix="rerun-"), tempfile.mkdtemp(prefix="fresh-")
    load.campaign_load(spark, changed, out)
    write = SavedTables.write

    def stop_at_patients(self, table, df, label=None):
        if table == "patients":
            raise KeyboardInterrupt
        return write(self, table, df, label)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(SavedTables, "write", stop_at_patients)
        load.campaign_load(spark, small, out)
    resumed = load.load_resume_after_stop(spark, small, out).collect()
    assert canonical(resumed) == canonical(load.campaign_load(spark, small, fresh).collect())
    for name in CLEAN_TABLES:
        assert canonical(SavedTables(spark, out).read(name).collect()) == canonical(SavedTables(spark, fresh).read(name).collect())


def test_report_suite_counts(spark, small):
    out = tempfile.mkdtemp(prefix="reports-")
    rows = {r.report: r.rows for r in load.report_suite(spark, small, out).collect()}
    assert len(rows) == 9 and all(v is not None for v in rows.values())
    assert SavedTables(spark, out).read("report_outcomes").filter("error IS NOT NULL").isEmpty()


def test_jdbc_options():
    opts = jdbc_options("jdbc:postgresql://db/campaign", "SELECT * FROM doses", partition_column="id",
                        lower_bound=0, upper_bound=1000, num_partitions=8)
    assert opts["dbtable"] == "(SELECT * FROM doses) AS source_query"
    assert opts["numPartitions"] == "8" and opts["partitionColumn"] == "id"
    with pytest.raises(ValueError):
        jdbc_options("jdbc:x", "SELECT 1", partition_column="id")
