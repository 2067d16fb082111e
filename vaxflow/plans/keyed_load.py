"""Loading the campaign under enforced keys and references.

A database refuses rows that break a key or point nowhere.  This load does the
same, table by table, parents first: a row is rejected if part of its key is
missing, if a reference finds no accepted parent, or if another row with its
key was taken.  So children of rejected rows are rejected too.  Every rejected
row goes to a quarantine table with the reason.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxflow.functions.dates import repair_date_text
from vaxflow.operators.joins import small_side
from vaxflow.plans.clean import clean_tables
from vaxflow.schema import FOREIGN_KEYS, LOAD_TIERS, PRIMARY_KEYS, RAW_SCHEMAS, RAW_TABLES
from vaxflow.session import results_root
from vaxflow.sources.raw import Campaign, check_raw_schema
from vaxflow.sources.tables import SavedTables


def parents_first() -> list[str]:
    """The raw tables, each after all tables it refers to."""
    order: list[str] = []
    while len(order) < len(RAW_TABLES):
        order += [t for t in RAW_TABLES if t not in order
                  and all(parent in order for child, _, parent, _ in FOREIGN_KEYS if child == t)]
    return order


def _all(conditions: list) -> F.Column:
    return reduce(lambda a, b: a & b, conditions)


def judge_rows(df: DataFrame, table: str, accepted: dict[str, DataFrame]) -> DataFrame:
    """The rows of a raw table with how many copies of each are accepted.

    Equal rows are put together: ``_rows`` counts them, ``_accepted`` says how
    many of them the load takes, and ``_reason`` why it takes none.
    ``accepted`` holds the accepted rows of the tables this one refers to.

    Patients are looked up last.  That brings each patient's rows together, so
    equal rows and rows with one key are found without moving the table again.
    """
    columns, key = RAW_SCHEMAS[table].names, PRIMARY_KEYS.get(table, ())
    rows = df
    values = {c: F.col(c) for c in columns}
    if table == "diagnosis":
        rows, values["date"] = rows.withColumn("_date", repair_date_text("date")), F.col("_date")
    orphan = F.lit(False)
    references = sorted([(cols, parent, pcols) for child, cols, parent, pcols in FOREIGN_KEYS if child == table],
                        key=lambda reference: reference[1] == "patients")
    for i, (cols, parent, pcols) in enumerate(references):
        names = [f"_parent{i}_{j}" for j in range(len(cols))]
        parents = accepted[parent].select(*[F.col(p).alias(n) for p, n in zip(pcols, names)], F.lit(True).alias(f"_found{i}"))
        rows = rows.join(small_side(parents), _all([F.col(c) == F.col(n) for c, n in zip(cols, names)]), "left").drop(*names)
        orphan = orphan | (_all([F.col(c).isNotNull() for c in cols]) & F.col(f"_found{i}").isNull())
    reason = F.when(orphan, "orphan")
    if key:
        reason = F.when(~_all([values[k].isNotNull() for k in key]), "null_key").otherwise(reason)
    rows = rows.withColumn("_reason", reason).drop(*[f"_found{i}" for i in range(len(references))])
    if not key:
        return rows.withColumn("_rows", F.lit(1).cast("long")).withColumn("_accepted", F.when(F.col("_reason").isNull(), F.col("_rows")).otherwise(0))
    position = [F.min(F.struct("_file", "_row")).alias("_first")] if "_file" in df.columns else []
    derived = [c for c in ("_date", "_reason") if c in rows.columns]
    rows = rows.groupBy(*columns, *derived).agg(F.count(F.lit(1)).alias("_rows"), *position)
    # Of all rows with one key that could be taken, the first in column order is.
    # Sorted by a number first, so hardly any texts are compared.
    keys = [values[k] for k in key]
    same_key = Window.partitionBy(F.xxhash64(*keys), "_reason", *keys).orderBy(*columns)
    return rows.withColumn("_accepted", F.when(F.col("_reason").isNull() & (F.row_number().over(same_key) == 1), 1).otherwise(0).cast("long")).drop("_date")


class AcceptedRows(Campaign):
    """The accepted rows of each raw table, for the cleaning steps."""

    def __init__(self, spark: SparkSession, base: str, judged: dict[str, DataFrame]):
        super().__init__(spark, base)
        self._frames = {name: df.filter("_accepted > 0").select(*RAW_SCHEMAS[name].names) for name, df in judged.items()}
        self._roster = judged["shifts"].filter("_accepted > 0").select(*RAW_SCHEMAS["shifts"].names, "_first.*")

    def roster_in_file_order(self) -> DataFrame:
        return self._roster


def keyed_campaign_load(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Load only rows that obey every key and reference.

    Writes the thirteen clean tables under ``out``, parents first, and the
    rejected rows to ``quarantine`` (table, reason, how many equal rows, and
    their values as JSON).  Returns per raw table how many of its rows were
    ``accepted``, lacked part of their key (``null_key``), referred to no
    accepted row (``orphan``) or repeated a key (``repeated``).  Shipment legs
    have no key and are never repeated.  A rerun replaces the earlier tables.
    Nothing is written if a raw table is missing or has the wrong columns.
    """
    for name in RAW_TABLES:
        check_raw_schema(spark, base, name)
    saved = SavedTables(spark, out or os.path.join(results_root(spark), "keyed"))
    raw, judged, accepted = Campaign(spark, base), {}, {}
    for name in parents_first():
        rows = raw.roster_in_file_order() if name == "shifts" else raw[name]
        saved.write(f"judged_{name}", judge_rows(rows, name, accepted))
        judged[name] = saved.read(f"judged_{name}")
        accepted[name] = judged[name].filter("_accepted > 0")
    rejected = [df.filter("_rows > _accepted").select(
        F.lit(name).alias("table"), F.coalesce("_reason", F.lit("repeated")).alias("reason"), (F.col("_rows") - F.col("_accepted")).alias("rows"),
        F.to_json(F.struct(*RAW_SCHEMAS[name].names)).alias("raw_values")) for name, df in judged.items()]
    saved.write("quarantine", reduce(DataFrame.unionByName, rejected))
    tables = clean_tables(AcceptedRows(spark, base, judged))
    for tier in LOAD_TIERS:
        for name in tier:
            saved.write(name, tables[name])

    def total(value: F.Column, name: str) -> F.Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(name)

    counts = [judged[name].agg(
        total(F.col("_accepted"), "accepted"), *[total(F.when(F.col("_reason") == r, F.col("_rows")), r) for r in ("null_key", "orphan")],
        total(F.when(F.col("_reason").isNull(), F.col("_rows") - F.col("_accepted")), "repeated")).select(F.lit(name).alias("table"), "*")
        for name in RAW_TABLES]
    return reduce(DataFrame.unionByName, counts)
