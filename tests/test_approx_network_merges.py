import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import canonical, duckdb_rows
from vaxflow.plans import approx as A
from vaxflow.plans import merges as M
from vaxflow.plans import network as N
from vaxflow.sources.raw import read_raw


def test_distinct_patients_within_bounds(spark, medium):
    got = {r.location: r.patients for r in A.approx_distinct_patients_by_station(spark, medium).collect()}
    _, exact = duckdb_rows(medium, "SELECT location, count(DISTINCT patientssno) FROM vaccinepatients "
                                   "WHERE location IS NOT NULL GROUP BY 1")
    assert set(got) == {loc for loc, _ in exact}
    for loc, n in exact:
        assert abs(got[loc] - n) <= (3 if n < 100 else 0.03 * n)


def _rank_ok(values, q, v):
    n = len(values)
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    return hi >= lo and (lo - 0.01 * n <= q * n <= hi + 0.01 * n)


def test_age_quartiles(spark, small):
    got = A.approx_age_quantiles_by_type(spark, small).collect()
    assert {r.q for r in got} == set(A.AGE_QUARTILES)
    _, rows = duckdb_rows(small, """
        WITH b AS (SELECT ssno, min(CAST(date_of_birth AS DATE)) AS dob FROM patients
                   WHERE date_of_birth IS NOT NULL GROUP BY 1),
        t AS (SELECT vp.patientssno, CAST(vp.date AS DATE) AS d, bt.type FROM vaccinepatients vp
              JOIN vaccinations v ON CAST(v.date AS DATE) = CAST(vp.date AS DATE) AND v.location = vp.location
              JOIN vaccinebatch bt ON bt.batchid = v.batchid)
        SELECT t.type, year(t.d) - year(b.dob) - CASE WHEN month(t.d) < month(b.dob) OR
               (month(t.d) = month(b.dob) AND day(t.d) < day(b.dob)) THEN 1 ELSE 0 END
        FROM t JOIN b ON b.ssno = t.patientssno WHERE b.dob <= t.d""")
    by_type = {}
    for t, age in rows:
        by_type.setdefault(t, []).append(age)
    for r in got:
        assert _rank_ok(sorted(by_type[r.type]), r.q, r.age)


def test_busiest_stations(spark, medium):
    got = {r.location: r.doses for r in A.approx_busiest_stations(spark, medium).collect()}
    _, rows = duckdb_rows(medium, "SELECT location, count(*) FROM vaccinepatients GROUP BY 1")
    total = sum(n for _, n in rows)
    for loc, n in rows:
        if loc is None:
            continue
        if n >= 0.01 * total:
            assert loc in got and abs(got[loc] - n) <= 0.001 * total
        if n < 0.009 * total:
            assert loc not in got
    assert "Harbour Arena Vaccination Hub" in got


def test_sampled_event_audit(spark, medium):
    got = A.sampled_event_audit(spark, medium, fraction=0.05, seed=3).collect()
    again = A.sampled_event_audit(spark, medium, fraction=0.05, seed=3).collect()
    assert canonical(got) == canonical(again)
    _, rows = duckdb_rows(medium, "SELECT location, count(DISTINCT CAST(date AS DATE)) FROM vaccinations GROUP BY 1")
    per_station = {}
    for r in got:
        per_station[r.location] = per_station.get(r.location, 0) + 1
    for loc, m in rows:
        assert per_station.get(loc, 0) == math.ceil(0.05 * m)


def test_components_match_union_find(spark, medium):
    got = {r.station: (r.component, r.size) for r in N.station_transport_components(spark, medium).collect()}
    _, nodes = duckdb_rows(medium, "SELECT name FROM vaccinationstations UNION SELECT departure FROM transportation_log "
                                   "UNION SELECT arrival FROM transportation_log")
    _, edges = duckdb_rows(medium, "SELECT DISTINCT departure, arrival FROM transportation_log")
    parent = {n: n for (n,) in nodes if n is not None}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        if a is not None and b is not None:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in parent:
        comps.setdefault(find(n), []).append(n)
    expected = {n: (min(members), len(members)) for members in comps.values() for n in members}
    assert got == expected


def test_flow_rank_matches_linear_solve(spark, medium):
    got = {r.station: r.rank for r in N.station_flow_rank(spark, medium).collect()}
    _, legs = duckdb_rows(medium, "SELECT departure, arrival FROM transportation_log")
    nodes = sorted({x for leg in legs for x in leg if x is not None})
    idx = {s: i for i, s in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in legs:
        if a is not None and b is not None and a != b:
            w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    m = np.zeros((n, n))
    for u in range(n):
        m[u] = w[u] / out[u] if out[u] > 0 else 1.0 / n
    # r = 0.15/n + 0.85 * m^T r
    r = np.linalg.solve(np.eye(n) - 0.85 * m.T, np.full(n, 0.15 / n))
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for s in nodes:
        assert abs(got[s] - r[idx[s]]) < 1e-9


def test_rank_rounds_broadcast_nothing(spark, monkeypatch):
    plans, cut = [], N.cut

    def noted(df):
        stored = cut(df)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored

    monkeypatch.setattr(N, "cut", noted)
    weights = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 2.0), ("b", "a", 1.0), ("c", "a", 1.0), ("a", "d", 3.0)], "src string, dst string, w double")
    N.weighted_rank(spark.createDataFrame([(x,) for x in "abcd"], "node string"), weights)
    rounds = plans[3:]
    assert rounds and not any("BroadcastExchange" in plan for plan in rounds)


def test_dose_upsert_is_idempotent(spark, small):
    rows = read_raw(spark, small, "vaccinepatients")
    a, b = rows.randomSplit([1.0, 2.0], seed=9)
    root = tempfile.mkdtemp(prefix="upsert-test-")
    got = M.dose_records_upsert(spark, small, [b, a, b], out=root)
    _, expected = duckdb_rows(small, "SELECT CAST(date AS DATE), location, patientssno, min(entered) "
                                     "FROM vaccinepatients GROUP BY 1, 2, 3")
    assert canonical(got.collect()) == canonical(expected)
