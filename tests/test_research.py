import pytest

from tests.conftest import assert_matches_sql
from vaxflow.plans import research


@pytest.mark.parametrize("scale", ["small", "odd"])
@pytest.mark.parametrize("job, sql", [(research.symptom_signals, research.SYMPTOM_SIGNALS_SQL), (research.research_extract, research.RESEARCH_EXTRACT_SQL)])
def test_matches_sql(spark, request, scale, job, sql):
    base = request.getfixturevalue(scale)
    assert_matches_sql(job(spark, base), base, sql)


def test_signals_read_the_tables_once(spark, small):
    assert not research.symptom_signals(spark, small).inputFiles()


def test_doses_move_to_their_event_and_their_patient_only(spark, small):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = research.research_extract(spark, small)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # People, diagnoses, events, batches and types move once, doses twice.
    assert plan.count("Exchange hashpartitioning") == 7
    assert "struct(date" not in plan


def test_rare_groups_lose_their_station(spark):
    groups = {("20-39", "F", "North"): 3, ("20-39", "F", None): 1, ("20-39", "F", "South"): 1, ("60+", None, "North"): 1, ("60+", None, "South"): 2}
    people = spark.createDataFrame([g for g, n in groups.items() for _ in range(n)], "age_group string, gender string, station string")
    released = {tuple(r)[:3]: r[3] for r in research.released_stations(people, 2).collect()}
    assert released == {("20-39", "F", "North"): "North", ("20-39", "F", None): "*", ("20-39", "F", "South"): "*", ("60+", None, "South"): "South"}
