"""Event planning against plain loops over small random tables."""

import collections
import datetime as dt
import random

import pytest

from tests.conftest import canonical, duckdb_rows
from vaxflow.plans import planning

DAY = dt.date(2022, 1, 1)


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n)


def loop_assign(events, batches):
    """Serve events one by one: the first batch left that has not expired."""
    left, given = sorted(batches, key=lambda b: (b[4], b[2])), []
    for station, kind, date in sorted(events, key=lambda e: e[2]):
        for batch in left:
            if batch[:2] == (station, kind) and batch[4] >= date:
                left.remove(batch)
                given.append((date, station, kind, batch[2], batch[3]))
                break
    return given


def loop_invite(events, waiting, min_days):
    left, invited = sorted(waiting, key=lambda p: (p[1], p[0])), []
    for date, station, kind, batch, places in sorted(events):
        suitable = [p for p in left if p[2:] == (station, kind) and (date - p[1]).days >= min_days][:places]
        invited += [(p[0], p[1], date, station, kind, batch) for p in suitable]
        left = [p for p in left if p not in suitable]
    return invited


@pytest.mark.parametrize("seed", range(4))
def test_assignments_equal_plain_loops(spark, seed):
    rng = random.Random(seed)
    groups = [("A", "V01"), ("A", "V02"), ("B", "V01")]
    events = [(*g, day(n)) for g in groups for n in rng.sample(range(20), rng.randint(1, 12))]
    batches = [(*rng.choice(groups), f"B{i:03}", rng.randint(1, 6), day(rng.randint(-5, 22))) for i in range(rng.randint(5, 30))]
    given = loop_assign(events, batches)
    got = planning.assign_batches(spark.createDataFrame(events, "station string, type string, date date"),
                                  spark.createDataFrame(batches, "station string, type string, batchid string, amount int, expires date"))
    assert canonical(got.collect()) == canonical(given)
    waiting = [(f"P{i}", day(rng.randint(-30, 5)), *rng.choice(groups)) for i in range(rng.randint(5, 60))]
    invited = planning.invite(spark.createDataFrame(given, "date date, station string, type string, batchid string, amount int"),
                              spark.createDataFrame(waiting, "patientssno string, last_date date, station string, type string"), 10)
    assert canonical(invited.collect()) == canonical(loop_invite(given, waiting, 10))


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_planned_events(spark, request, scale):
    base = request.getfixturevalue(scale)
    planned = {(d, s, t) for d, s, t in spark.read.parquet(f"{base}/planned_vaccinations.parquet").selectExpr("CAST(date AS DATE)", "location", "type").collect()}
    _, batches = duckdb_rows(base, """
        WITH l AS (SELECT * FROM transportation_log WHERE datearr IS NOT NULL),
        w AS (SELECT batchid, min(arrival) AS station FROM l
              WHERE datearr = (SELECT max(datearr) FROM l m WHERE m.batchid = l.batchid) GROUP BY 1 HAVING count(DISTINCT arrival) = 1)
        SELECT w.station, b.type, b.batchid, b.amount, CAST(b.expiration AS DATE) FROM vaccinebatch b JOIN w USING (batchid)
        WHERE b.amount > 0 AND b.batchid NOT IN (SELECT batchid FROM vaccinations WHERE batchid IS NOT NULL)""")
    given = {(d, s): (b, n) for d, s, _, b, n in loop_assign([(s, t, d) for d, s, t in planned if t], batches)}
    workers = collections.defaultdict(set)
    for station, weekday, worker in duckdb_rows(base, "SELECT station, weekday, worker FROM shifts")[1]:
        workers[station, weekday].add(worker)
    expected = [(d, s, t, *given.get((d, s), (None, None)), len(workers[s, d.strftime("%A")])) for d, s, t in planned]
    assert given and canonical(planning.planned_event_assignment(spark, base).collect()) == canonical(expected)


def test_nobody_is_invited_twice_and_places_suffice(spark, odd):
    rows = planning.vaccination_invitations(spark, odd).collect()
    places = {r.batchid: r.amount for r in planning.planned_event_assignment(spark, odd).collect()}
    assert rows and len({r.patientssno for r in rows}) == len(rows)
    assert all(n <= places[batch] for batch, n in collections.Counter(r.batchid for r in rows).items())
