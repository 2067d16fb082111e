import datetime as dt
import re
from collections import Counter

import pytest

from tests.conftest import assert_matches_sql
from tests.test_edge_cases import make_base
from vaxflow.plans import quality as Q
from vaxflow.schema import PRIMARY_KEYS

CASES = [
    (Q.primary_key_audit, Q.PRIMARY_KEY_AUDIT_SQL),
    (Q.foreign_key_audit, Q.FOREIGN_KEY_AUDIT_SQL),
    (Q.data_quality_summary, Q.DATA_QUALITY_SUMMARY_SQL),
    (Q.raw_schema_conform, Q.RAW_SCHEMA_CONFORM_SQL),
    (Q.double_dose_entries, Q.DOUBLE_DOSE_ENTRIES_SQL),
    (Q.late_dose_entries, Q.LATE_DOSE_ENTRIES_SQL),
    (Q.table_preview, Q.TABLE_PREVIEW_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_sql(spark, request, scale, fn, sql):
    base = request.getfixturevalue(scale)
    assert_matches_sql(fn(spark, base), base, sql)


def test_references_are_audited_without_a_join(spark, small):
    plan = Q.foreign_key_audit(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Join" not in plan


def test_keys_are_sorted_and_not_counted_one_by_one(spark, small):
    plan = Q.primary_key_audit(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\bWindow \[", plan)) == len(PRIMARY_KEYS)


def test_larger_tables_are_audited_in_more_tasks(spark, monkeypatch):
    # People and doses made up for the test.
    day = dt.datetime(2021, 3, 1)
    people = [f"p{i % 950}" for i in range(1000)]
    dosed = [f"p{i % 1100}" for i in range(3000)]
    base = make_base(spark, patients=[(p, None, None, None) for p in people], vaccinepatients=[(day, "X", p, day) for p in dosed])
    monkeypatch.setattr(Q, "ROWS_PER_TASK", 400)

    keys, references = Q.primary_key_audit(spark, base), Q.foreign_key_audit(spark, base)
    assert {("ssno", "3"), ("date", "8")} <= partitions_by_first_column(keys)
    assert ("patientssno", "11") in partitions_by_first_column(references)

    assert sorted(map(tuple, keys.collect())) == sorted(
        [("patients", p, n) for p, n in Counter(people).items() if n > 1]
        + [("vaccinepatients", f"2021-03-01 00:00:00|X|{p}", n) for p, n in Counter(dosed).items() if n > 1])
    assert sorted(map(tuple, references.collect())) == sorted(
        [("vaccinepatients.patientssno", p, n) for p, n in Counter(dosed).items() if p not in people]
        + [("vaccinepatients.date,location", "2021-03-01 00:00:00|X", 3000)])


def partitions_by_first_column(df):
    """Partitions of each shuffle whose number the job sets, with the first column it goes by."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return set(re.findall(r"hashpartitioning\((\w+)#[^)]*, (\d+)\), REPARTITION_BY_NUM", plan))
