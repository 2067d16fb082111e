"""Adding further workbooks to the stored clean tables of a running campaign.

Each workbook adds its rows as a part of its own to every table, so earlier
parts are never read or rewritten.  Two things tie workbooks together.  Shifts
keep the number they got first, and new ones take the next free numbers.  An
event may come before the roster that names its shift, so the small events
table is written anew each time, with the shift ids known by then.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxflow.operators.windows import sequence_id
from vaxflow.plans.clean import build_shift_dimension, checked_shifts, clean_tables, match_events
from vaxflow.schema import LOAD_TIERS, RAW_TABLES
from vaxflow.session import results_root
from vaxflow.sources.raw import Campaign, check_raw_schema
from vaxflow.sources.tables import SavedTables

# The one table that is kept whole instead of in parts.
WHOLE = "vaccinations"


def new_shifts(roster_in_file_order: DataFrame, known: DataFrame) -> DataFrame:
    """Shifts of a roster that are not ``known`` yet, with the next free ids."""
    old = known.select(F.col("station").alias("_station"), F.col("weekday").alias("_weekday"))
    new = build_shift_dimension(roster_in_file_order).join(
        old, F.col("station").eqNullSafe(F.col("_station")) & F.col("weekday").eqNullSafe(F.col("_weekday")), "left_anti")
    start = known.agg(F.coalesce(F.max("shiftid") + 1, F.lit(0))).first()[0]
    return sequence_id(new.withColumnRenamed("shiftid", "_order"), "_order", "shiftid", start).drop("_order")


def add_workbook(spark: SparkSession, base: str, out: str | None = None, workbook: str | None = None) -> DataFrame:
    """Add the raw tables under ``base`` to the clean tables under ``out``.

    A workbook is known by its name, by default the last part of ``base``.  One
    that was loaded before changes nothing, and after a stop only its missing
    tables are written, so just run it again.  Equal rows of different workbooks
    are all kept.  Run one load at a time.  Returns the rows that each clean
    table now holds; ``stored_table`` reads a table.
    """
    name = workbook or os.path.basename(base.rstrip("/"))
    for table in RAW_TABLES:
        check_raw_schema(spark, base, table)
    saved = SavedTables(spark, out or os.path.join(results_root(spark), "running-campaign"))
    c = Campaign(spark, base)
    schema = clean_tables(c, spark.createDataFrame([], "station string, weekday string, shiftid int"))["shifts"].schema
    if not saved.versions("shifts", label=name):
        saved.write("shifts", new_shifts(c.roster_in_file_order(), saved.read_all("shifts", schema)), name)
    shifts = checked_shifts(saved.read_all("shifts", schema))
    tables = clean_tables(c, shifts)
    if saved.has(WHOLE):
        tables[WHOLE] = match_events(saved.read(WHOLE).drop("shiftid").unionByName(tables[WHOLE].drop("shiftid")), shifts)
    for tier in LOAD_TIERS:
        for table in tier:
            if not saved.versions(table, label=name):
                saved.write(table, tables[table], name)
    counts = [stored_table(saved, table).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias("table"), "rows")
              for tier in LOAD_TIERS for table in tier]
    return reduce(DataFrame.unionByName, counts)


def stored_table(saved: SavedTables, table: str) -> DataFrame:
    """A clean table with the rows of all workbooks."""
    newest = saved.read(table)
    return newest if table == WHOLE else saved.read_all(table, newest.schema)
