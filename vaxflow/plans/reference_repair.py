"""Mending mistyped references in the raw tables before a load.

A dose typed in for ``240411a000006453`` belongs to patient ``240411A000006453``,
but no join finds them.  This job looks, for every value that points at no
parent row, for the one parent it can mean: the same text in other letter case
or with spaces around it, or, for codes of people, a text of the same length
that differs in one character.  If several fit, the value stays as it is.

Codes one character apart are found with an equality join: an unknown code is
listed with each of its characters replaced by every other one that people's
codes have in that place.  So the search grows with the unknown codes, and the
people are looked through once, however many there are.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaxflow.functions.columns import key_text
from vaxflow.operators.joins import small_side
from vaxflow.operators.lineage import cut
from vaxflow.plans.keyed_load import parents_first
from vaxflow.plans.quality import reference_name
from vaxflow.schema import FOREIGN_KEYS, RAW_SCHEMAS, RAW_TABLES
from vaxflow.session import new_run_folder
from vaxflow.sources.raw import Campaign, check_raw_schema, raw_path, read_raw

#: Tables whose keys are codes of people, typed by hand.
PEOPLE = ("patients", "staffmembers")


def _values(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The complete values of some columns, as a struct ``value`` of ``part0``, ``part1``..."""
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    return df.filter(complete).select(F.struct(*[F.col(c).alias(f"part{i}") for i, c in enumerate(columns)]).alias("value"))


def _loose(df: DataFrame) -> Column:
    """The value without letter case and without spaces at its parts' ends."""
    parts = [(F.col("value")[f.name], f) for f in df.schema["value"].dataType.fields]
    return F.struct(*[(F.lower(F.trim(part)) if isinstance(f.dataType, T.StringType) else part).alias(f.name) for part, f in parts])


def _only(value: str) -> Column:
    """The value that all rows of a group hold, or NULL if they hold several."""
    return F.when(F.min(value) == F.max(value), F.min(value))


def _characters(df: DataFrame, name: str) -> DataFrame:
    """Each code's characters, called ``name``, with their places ``at`` from 1."""
    code = F.col("value")["part0"]
    places = df.filter(F.length(code) > 0).select("value", F.explode(F.sequence(F.lit(1), F.length(code))).alias("at"))
    return places.withColumn(name, F.substring(code, F.col("at"), F.lit(1)))


def one_character_apart(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """Each unknown code (``value``) with the known codes ``near`` it: those of
    the same length that differ in exactly one character."""
    used = cut(_characters(known, "other").select("at", "other").distinct())
    code, at = F.col("value")["part0"], F.col("at")
    changed = F.concat(F.substring(code, F.lit(1), at - 1), F.col("other"), F.substring(code, at + 1, F.length(code)))
    tried = (_characters(unknown, "own").join(small_side(used), "at").filter(F.col("own") != F.col("other"))
             .select("value", F.struct(changed.alias("part0")).alias("near")))
    return known.select(F.col("value").alias("near")).join(small_side(tried), "near").select("value", "near")


def find_repairs(child: DataFrame, columns: tuple[str, ...], parent: DataFrame, parent_columns: tuple[str, ...],
                 people: bool = False) -> DataFrame:
    """Values of a reference that no parent row has, and what they should be.

    Returns ``value``, ``rows`` (child rows holding it) and ``repaired``, which
    is NULL unless exactly one parent value fits.  ``people`` also lets codes
    that differ in one character fit, where no other spelling does.
    """
    known = _values(parent, parent_columns)
    unknown = _values(child, columns).groupBy("value").agg(F.count(F.lit(1)).alias("rows")).join(known, "value", "left_anti")
    unknown = cut(unknown.withColumn("loose", _loose(unknown)))
    if unknown.isEmpty():
        return unknown.select("value", F.col("value").alias("repaired"), "rows")
    # Few parents are spelled like an unknown value, so only those are grouped.
    spellings = (known.withColumn("loose", _loose(known)).join(small_side(unknown.select("loose").distinct()), "loose", "left_semi")
                 .groupBy("loose").agg(_only("value").alias("repaired"), F.lit(True).alias("spelled")))
    found = cut(unknown.join(spellings, "loose", "left").drop("loose"))
    if people:
        near = one_character_apart(found.filter("spelled IS NULL").select("value"), known).groupBy("value").agg(_only("near").alias("near"))
        found = cut(found.join(near, "value", "left").withColumn("repaired", F.coalesce("repaired", "near")))
    return found.select("value", "repaired", "rows")


def mend(child: DataFrame, columns: tuple[str, ...], repairs: DataFrame) -> DataFrame:
    """The child rows with each repaired value in place of the old one."""
    names = [(c, f"_old{i}", f"_new{i}") for i, c in enumerate(columns)]
    known = repairs.filter("repaired IS NOT NULL").select(*[
        F.col(f"{side}.part{i}").alias(name[at]) for i, name in enumerate(names) for at, side in ((1, "value"), (2, "repaired"))])
    same = reduce(lambda a, b: a & b, [F.col(c) == F.col(old) for c, old, _ in names])
    mended = child.join(small_side(known), same, "left")
    return mended.withColumns({c: F.coalesce(new, c) for c, _, new in names}).select(*child.columns)


def reference_repair(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the raw tables with mended references to a new folder ``out``.

    A load takes that folder as its ``base``.  Tables are mended parents first,
    so doses are compared with the mended events.  No row is dropped, merged or
    changed otherwise, and the duty roster keeps its order.  Returns each value
    that points at no parent row: ``reference``, ``value``, ``repaired`` (NULL if
    no parent or several fit) and ``rows``.  Nothing is written if a raw table is
    missing or has the wrong columns.
    """
    for name in RAW_TABLES:
        check_raw_schema(spark, base, name)
    out = out or new_run_folder(spark, "mended")
    raw, mended, reports = Campaign(spark, base), {}, []
    for name in parents_first():
        rows = raw.roster_in_file_order() if name == "shifts" else raw[name]
        for child, columns, parent, parent_columns in FOREIGN_KEYS:
            if child == name:
                repairs = find_repairs(raw[name], columns, mended[parent], parent_columns, parent in PEOPLE)
                rows = mend(rows, columns, repairs)
                types = [RAW_SCHEMAS[name][c].dataType for c in columns]
                value, repaired = [F.concat_ws("|", *[key_text(F.col(side)[f"part{i}"], t) for i, t in enumerate(types)])
                                   for side in ("value", "repaired")]
                reports.append(repairs.select(F.lit(reference_name(name, columns)).alias("reference"), value.alias("value"),
                                              F.when(F.col("repaired").isNotNull(), repaired).alias("repaired"), "rows"))
        if name == "shifts":
            rows = rows.orderBy("_file", "_row")
        rows.select(*RAW_SCHEMAS[name].names).write.mode("errorifexists").parquet(raw_path(out, name))
        mended[name] = read_raw(spark, out, name)
    return reduce(DataFrame.unionByName, reports)
