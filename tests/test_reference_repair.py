"""Mended references, compared with a search through all parents."""

import collections
import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tests.conftest import canonical, duckdb_rows
from vaxflow.plans import load, quality
from vaxflow.plans.keyed_load import parents_first
from vaxflow.plans.reference_repair import one_character_apart, reference_repair
from vaxflow.schema import FOREIGN_KEYS, RAW_SCHEMAS, RAW_TABLES
from vaxflow.sources.raw import RawSchemaError, read_raw


def as_text(value):
    return None if value is None else "|".join(str(part) for part in value)


def search_all_parents(base):
    """The report and the mended rows, one value after another."""
    tables, report = {}, []
    for table in parents_first():
        columns, rows = duckdb_rows(base, f"SELECT * FROM {table}")
        rows = [list(r) for r in rows]
        for child, cols, parent, pcols in FOREIGN_KEYS:
            if child != table:
                continue
            at, names = [columns.index(c) for c in cols], RAW_SCHEMAS[parent].names
            known = {tuple(r[names.index(c)] for c in pcols) for r in tables[parent]}
            known = {k for k in known if None not in k}
            loose = collections.defaultdict(set)
            for k in known:
                loose[tuple(p.strip(" ").lower() if isinstance(p, str) else p for p in k)].add(k)
            count = collections.Counter(tuple(r[i] for i in at) for r in rows)
            fixed = {}
            for value, n in count.items():
                if None in value or value in known:
                    continue
                fits = loose.get(tuple(p.strip(" ").lower() if isinstance(p, str) else p for p in value), set())
                if not fits and parent in ("patients", "staffmembers"):
                    fits = {k for k in known if len(k[0]) == len(value[0]) and sum(a != b for a, b in zip(k[0], value[0])) == 1}
                fixed[value] = next(iter(fits)) if len(fits) == 1 else None
                report.append((f"{table}.{','.join(cols)}", as_text(value), as_text(fixed[value]), n))
            for r in rows:
                for i, part in zip(at, fixed.get(tuple(r[i] for i in at)) or ()):
                    r[i] = part
        tables[table] = rows
    return report, tables


def with_typing_errors(spark, base):
    """The tables with mistyped references, made up for the test."""
    root = tempfile.mkdtemp(prefix="mistyped-")
    day = dt.datetime(2021, 3, 1)
    changed = {
        "patients": [("010180-00000000X", "a", None, "F"), ("010180-00000000Y", "b", None, "F"), ("", "no code", None, None), ("äö-1", "c", None, None)],
        "vaccinationstations": [("Twin", None, None), ("TWIN", None, None), ("Lone Hill", None, None)],
        "vaccinations": [(day, " lone hill ", None), (day, "twin", None)],
        "vaccinepatients": [(day, "LONE HILL", "010180-00000000x", day), (day, " lone hill ", "010180-00000000Z", day),
                            (day, "Lone Hill", " 010180-00000000y", day), (day, "twin", "äü-1", day), (day, "Twin", "äü-12", day),
                            (day, None, "a", None), (None, "Lone Hill", "", day), (day, "nowhere", "110180-00000000X", day)],
        "diagnosis": [("010180-10000000Y", "HEADACHE", "2021-03-02")] * 3 + [(None, None, None)],
    }
    for name in RAW_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if name in changed:
            rows = spark.createDataFrame(changed[name], RAW_SCHEMAS[name])
            read_raw(spark, base, name).unionByName(rows).write.parquet(path)
        else:
            os.symlink(os.path.join(base, f"{name}.parquet"), path)
    return root


@pytest.fixture(scope="module", params=["odd", "mistyped"])
def repaired(request, spark, odd, small):
    base = odd if request.param == "odd" else with_typing_errors(spark, small)
    out = os.path.join(tempfile.mkdtemp(prefix="mended-"), "tables")
    return base, out, reference_repair(spark, base, out).collect()


def plain_files(base):
    """The tables with one file each."""
    root = tempfile.mkdtemp(prefix="views-")
    for name in RAW_TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.isdir(path):
            pq.write_table(pq.read_table(path), os.path.join(root, f"{name}.parquet"))
        else:
            os.symlink(path, os.path.join(root, f"{name}.parquet"))
    return root


def test_report_and_tables_equal_a_full_search(spark, repaired):
    base, out, report = repaired
    expected, tables = search_all_parents(plain_files(base))
    assert canonical(report) == canonical(expected)
    for name in RAW_TABLES:
        assert canonical(read_raw(spark, out, name).collect()) == canonical(tables[name]), name


def test_audit_finds_what_could_not_be_mended(spark, repaired):
    _, out, report = repaired
    left = {(r.reference, r.value): r.rows for r in report if r.repaired is None}
    assert {(r.reference, r.value): r.rows for r in quality.foreign_key_audit(spark, out).collect()} == left


def test_load_takes_the_mended_tables(spark, repaired):
    base, out, _ = repaired
    roster = [read_raw(spark, b, "shifts", with_position=True).orderBy("_file", "_row").select("weekday").collect() for b in (base, out)]
    assert roster[0] == roster[1]
    rows = {r[0]: r[1] for r in load.campaign_load(spark, out, tempfile.mkdtemp(prefix="load-")).collect()}
    assert rows["vaccinepatients"] == read_raw(spark, base, "vaccinepatients").count()


def test_an_earlier_folder_is_not_replaced(spark, repaired):
    base, out, _ = repaired
    with pytest.raises(Exception, match="already exists"):
        reference_repair(spark, base, out)
    with pytest.raises(RawSchemaError):
        reference_repair(spark, tempfile.mkdtemp(prefix="nothing-"))


def test_codes_one_character_apart(spark):
    """Codes made up for the test; only unknown ones are listed once per character."""
    def codes(*texts):
        return spark.createDataFrame([((t,),) for t in texts], "value struct<part0: string>")

    found = one_character_apart(codes("abc", "äbc", "xyz", "ab", ""), codes("abd", "abc", "xbc", "abc", "ayz", "abcd", ""))
    assert {(r.value.part0, r.near.part0) for r in found.collect()} == {
        ("abc", "abd"), ("abc", "xbc"), ("äbc", "abc"), ("äbc", "xbc"), ("xyz", "ayz")}
