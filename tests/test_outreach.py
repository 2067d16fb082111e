import collections
import json
import os
import tempfile

import pytest

from tests.conftest import assert_matches_sql, canonical, duckdb_rows
from vaxflow.plans import outreach
from vaxflow.plans.clean import DIAGNOSIS_DATE_REPAIR_SQL


@pytest.mark.parametrize("job, sql", [(outreach.unfinished_courses, outreach.UNFINISHED_COURSES_SQL), (outreach.batch_recall, outreach.BATCH_RECALL_SQL),
                                      ])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_sql(spark, request, scale, job, sql):
    base = request.getfixturevalue(scale)
    assert_matches_sql(job(spark, base), base, sql)


def test_recall_of_nothing(spark, small):
    assert outreach.batch_recall(spark, small, manufacturer="nobody").isEmpty()


def test_exported_records(spark, odd):
    """Each document against the rows it was made of, put together in plain Python."""
    def text(date):
        return None if date is None else date.isoformat()

    def last_null(*values):
        return tuple((v is None, v or "") for v in values)

    types, doses, found, people = {}, collections.defaultdict(set), collections.defaultdict(set), {}
    for date, station, kind in duckdb_rows(odd, "SELECT CAST(v.date AS DATE), v.location, b.type FROM vaccinations v JOIN vaccinebatch b USING (batchid)")[1]:
        types[date, station] = min(kind, types.get((date, station), kind))
    for person, date, station in duckdb_rows(odd, "SELECT patientssno, CAST(date AS DATE), location FROM vaccinepatients")[1]:
        doses[person].add((text(date), station, types.get((date, station))))
    for person, symptom, date in duckdb_rows(odd, f"SELECT patient, symptom, date FROM ({DIAGNOSIS_DATE_REPAIR_SQL})")[1]:
        found[person].add((text(date), symptom))
    for person, born in duckdb_rows(odd, "SELECT ssno, CAST(min(date_of_birth) AS DATE) FROM patients GROUP BY 1")[1]:
        people[person] = text(born)
    expected = [(p, born, sorted(doses[p], key=lambda d: last_null(*d[:2])), sorted(found[p], key=lambda d: last_null(*d)))
                for p, born in people.items()]
    out = tempfile.mkdtemp(prefix="records-")
    got = outreach.patient_record_export(spark, odd, out)
    assert canonical(got.collect()) == canonical(expected)
    folder = os.path.join(out, "patient_records")
    lines = [line for version in os.listdir(folder) for name in os.listdir(os.path.join(folder, version)) if name.endswith(".json")
             for line in open(os.path.join(folder, version, name), encoding="utf-8")]
    assert len(lines) == len(people)
    assert all(list(json.loads(line)) == ["ssno", "birthday", "doses", "diagnoses"] for line in lines[:100])
