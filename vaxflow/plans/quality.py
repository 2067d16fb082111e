"""Data quality: key audits, column profiles, type conformance and dose
record checks, run over the raw tables before (or instead of) a load.

The reference audit counts rows per value, part by part, so a hot value (the hub
station) becomes one row before anything is shuffled.  Keys hardly ever repeat,
so the key audit sorts them instead of keeping a counter for each.  Both deal out
large tables by rows, so a task needs no more memory when the tables grow.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaxflow.functions.columns import key_text
from vaxflow.functions.dates import day_start, repair_date_text
from vaxflow.plans import frames
from vaxflow.plans.clean import DIAGNOSIS_DATE_REPAIR_SQL
from vaxflow.schema import FOREIGN_KEYS, PRIMARY_KEYS, RAW_SCHEMAS, RAW_TABLES, clean_type
from vaxflow.session import results_root
from vaxflow.sources.raw import Campaign, read_raw
from vaxflow.sources.tables import SavedTables


# Rows of a large table that one task of an audit gets, on average.
ROWS_PER_TASK = 1_000_000


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _key_value(df: DataFrame, cols: tuple[str, ...]) -> F.Column:
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.concat_ws("|", *[key_text(c, types[c]) for c in cols])


# -- key audits -------------------------------------------------------------------------

def _dealt(df: DataFrame, cols: tuple[str, ...], rows: int) -> DataFrame:
    """The ``rows`` rows of ``df`` with equal values of ``cols`` in one partition.

    The number of partitions follows the rows.  Spark's own choice follows the
    compressed size, and sorting or counting takes many times that in memory."""
    return df.repartition(rows // ROWS_PER_TASK + 1, *cols)


def primary_key_audit(spark: SparkSession, base: str) -> DataFrame:
    """Key values that have a NULL part or occur in two or more rows, per raw
    table with an inferred key.  ``key_value`` joins the parts with '|'
    (timestamps as ``yyyy-MM-dd HH:mm:ss``, NULL as ``\\N``)."""
    c = Campaign(spark, base)
    parts = []
    for table, key in PRIMARY_KEYS.items():
        df = c[table]
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
        # Sorted by a number first, so hardly any texts are compared.
        same_key = Window.partitionBy(F.xxhash64(*key), *key)
        found = (_dealt(df.select(*key), key, df.count()).withColumn("_rows", F.count(F.lit(1)).over(same_key))
                 .filter(any_null | (F.col("_rows") >= 2)))
        groups = found.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(groups.select(F.lit(table).alias("table"), _key_value(df, key).alias("key_value"), "rows"))
    return _union(parts)


def _key_sql(table: str, cols: tuple[str, ...]) -> str:
    types = {f.name: f.dataType for f in RAW_SCHEMAS[table].fields}
    texts = []
    for col in cols:
        if isinstance(types[col], T.TimestampNTZType):
            texts.append(f"coalesce(strftime({col}, '%Y-%m-%d %H:%M:%S'), '\\N')")
        else:
            texts.append(f"coalesce(CAST({col} AS VARCHAR), '\\N')")
    return " || '|' || ".join(texts)


PRIMARY_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", {_key_sql(t, k)} AS key_value, count(*) AS rows FROM {t} "
    f"GROUP BY {', '.join(k)} HAVING count(*) >= 2 OR {' OR '.join(f'{x} IS NULL' for x in k)}"
    for t, k in PRIMARY_KEYS.items())


def reference_name(child: str, cols: tuple[str, ...]) -> str:
    return f"{child}.{','.join(cols)}"


def foreign_key_audit(spark: SparkSession, base: str) -> DataFrame:
    """References in the raw tables that point at no parent row: one row per
    reference and orphan value, with the number of child rows holding it.
    Values with a NULL part are never orphans.

    Child and parent rows are counted together, so a task keeps one counter per
    value instead of sorting both tables' values for a join.  Values of a large
    parent table hardly repeat within a part of a file, so their rows are dealt
    out before they are counted."""
    c = Campaign(spark, base)
    rows = {table: c[table].count() for table in RAW_TABLES}
    parts = []
    for child, ccols, parent, pcols in FOREIGN_KEYS:
        ch = c[child]
        present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in ccols])
        held = ch.filter(present).select(*ccols, F.lit(1).alias("_held"))
        known = c[parent].select(*[F.col(p).alias(k) for p, k in zip(pcols, ccols)], F.lit(None).cast("int").alias("_held"))
        values = held.unionByName(known)
        if rows[parent] > ROWS_PER_TASK:
            values = _dealt(values, ccols, rows[child] + rows[parent])
        orphans = (values.groupBy(*ccols)
                   .agg(F.count("_held").alias("rows"), F.count(F.lit(1)).alias("_all")).filter(F.col("rows") == F.col("_all")))
        parts.append(orphans.select(F.lit(reference_name(child, ccols)).alias("reference"),
                                    _key_value(ch, ccols).alias("value"), "rows"))
    return _union(parts)


FOREIGN_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{reference_name(ch, cc)}' AS reference, {_key_sql(ch, cc)} AS value, count(*) AS rows "
    f"FROM {ch} c WHERE {' AND '.join(f'{x} IS NOT NULL' for x in cc)} AND NOT EXISTS "
    f"(SELECT 1 FROM {pt} p WHERE {' AND '.join(f'p.{pc} = c.{x}' for pc, x in zip(pk, cc))}) "
    f"GROUP BY {', '.join(cc)}"
    for ch, cc, pt, pk in FOREIGN_KEYS)


# -- column profile -----------------------------------------------------------------------

def data_quality_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per raw table and column: rows, NULLs and exact distinct non-NULL
    values, plus the table's repeated rows (rows minus distinct rows)."""
    c = Campaign(spark, base)
    parts = []
    for table in RAW_TABLES:
        df = c[table]
        cols = df.columns
        stats = df.agg(F.count(F.lit(1)).alias("rows"),
                       *[F.count(F.col(x)).alias(f"_nn{i}") for i, x in enumerate(cols)],
                       *[F.count_distinct(F.col(x)).alias(f"_nd{i}") for i, x in enumerate(cols)])
        repeated = (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
                    .agg((F.sum("_n") - F.count(F.lit(1))).alias("repeated_rows")))
        per_column = F.explode(F.array(*[
            F.struct(F.lit(x).alias("column"), (F.col("rows") - F.col(f"_nn{i}")).alias("nulls"),
                     F.col(f"_nd{i}").alias("distinct_values"))
            for i, x in enumerate(cols)])).alias("col")
        long = stats.select(F.lit(table).alias("table"), "rows", per_column)
        parts.append(long.join(repeated.select(F.lit(table).alias("table"), "repeated_rows"), "table")
                     .select("table", "col.column", "rows", "col.nulls", "col.distinct_values",
                             F.coalesce("repeated_rows", F.lit(0)).cast("bigint").alias("repeated_rows")))
    return _union(parts)


DATA_QUALITY_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", '{f.name}' AS \"column\", count(*) AS rows, "
    f"count(*) - count({f.name}) AS nulls, count(DISTINCT {f.name}) AS distinct_values, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows "
    f"FROM {t}"
    for t in RAW_TABLES for f in RAW_SCHEMAS[t].fields)


# -- type conformance ----------------------------------------------------------------------

def conform(table: str, df: DataFrame) -> tuple[DataFrame, F.Column]:
    """The table's columns converted to clean types, and a flag that is true
    when a value present in the raw row turned NULL."""
    converted, lost = [], []
    for field in RAW_SCHEMAS[table].fields:
        raw = F.col(field.name)
        target = clean_type(table, field.name, field.dataType)
        if table == "diagnosis" and field.name == "date":
            value = repair_date_text(raw)
        elif isinstance(target, T.DateType) and not isinstance(field.dataType, T.DateType):
            value = F.to_date(raw)
        else:
            value = raw.try_cast(target)
        converted.append(value.alias(field.name))
        lost.append(raw.isNotNull() & value.isNull())
    return df.select(*converted), reduce(lambda a, b: a | b, lost)


def raw_schema_conform(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Convert every raw table to the clean types and count rows where a
    present value could not be converted.  Flagged rows keep their NULL in
    the clean data and are written, with their table name and raw values as
    JSON, to the ``quarantine`` table under ``out``."""
    c = Campaign(spark, base)
    counts, flagged_rows = [], []
    for table in RAW_TABLES:
        df = c[table]
        _, flag = conform(table, df)
        marked = df.withColumn("_flagged", flag)
        counts.append(marked.agg(F.count(F.lit(1)).alias("rows"), F.count_if("_flagged").alias("flagged"))
                      .select(F.lit(table).alias("table"), "rows", "flagged"))
        flagged_rows.append(marked.filter("_flagged")
                            .select(F.lit(table).alias("table"),
                                    F.to_json(F.struct(*[F.col(x) for x in df.columns])).alias("raw_values")))
    SavedTables(spark, out or results_root(spark)).write("quarantine", _union(flagged_rows))
    return _union(counts)


# -- dose record checks ----------------------------------------------------------------------

def double_dose_entries(spark: SparkSession, base: str) -> DataFrame:
    """Doses typed in more than once: the same patient, date and station in
    several dose records, with the first and last entry times."""
    d = frames.doses(Campaign(spark, base))
    return (d.groupBy("date", "location", "patientssno")
            .agg(F.count(F.lit(1)).alias("entries"), F.min("entered").alias("first_entered"),
                 F.max("entered").alias("last_entered"))
            .filter(F.col("entries") >= 2))


DOUBLE_DOSE_ENTRIES_SQL = """
SELECT CAST(date AS DATE) AS date, location, patientssno, count(*) AS entries,
       min(entered) AS first_entered, max(entered) AS last_entered
FROM vaccinepatients GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""


def late_dose_entries(spark: SparkSession, base: str, lag_days: int = 3) -> DataFrame:
    """Per station: dose records, records typed in more than ``lag_days``
    days after the start of the dose date, and the worst delay in whole days."""
    vp = Campaign(spark, base)["vaccinepatients"]
    start = day_start("date")
    delay_seconds = F.unix_seconds(F.col("entered").cast("timestamp")) - F.unix_seconds(start.cast("timestamp"))
    late = F.col("entered") > start + F.make_dt_interval(F.lit(lag_days))
    return (vp.groupBy("location")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"),
                 F.max(F.floor(delay_seconds / 86400)).cast("int").alias("max_delay_days")))


LATE_DOSE_ENTRIES_SQL = """
SELECT location, count(*) AS rows,
       count(*) FILTER (WHERE entered > CAST(CAST(date AS DATE) AS TIMESTAMP) + INTERVAL 3 DAY) AS late_rows,
       CAST(max(floor(epoch(entered - CAST(CAST(date AS DATE) AS TIMESTAMP)) / 86400)) AS INTEGER)
         AS max_delay_days
FROM vaccinepatients GROUP BY location
"""


def table_preview(spark: SparkSession, base: str, table: str = "patients", n: int = 95) -> DataFrame:
    """The first ``n`` rows of a raw table with all columns sorted ascending,
    left to right, NULL first.  Spark keeps only the leading ``n`` rows of
    each partition before the final merge."""
    df = read_raw(spark, base, table)
    return df.orderBy(*[F.col(x).asc_nulls_first() for x in df.columns]).limit(n)


TABLE_PREVIEW_SQL = """
SELECT * FROM patients
ORDER BY ssno ASC NULLS FIRST, name ASC NULLS FIRST, date_of_birth ASC NULLS FIRST, gender ASC NULLS FIRST
LIMIT 95
"""


RAW_SCHEMA_CONFORM_SQL = "\nUNION ALL\n".join(
    (f"SELECT 'diagnosis' AS \"table\", count(*) AS rows, "
     f"count(*) FILTER (WHERE raw_date IS NOT NULL AND date IS NULL) AS flagged "
     f"FROM ({DIAGNOSIS_DATE_REPAIR_SQL})")
    if t == "diagnosis" else f"SELECT '{t}' AS \"table\", count(*) AS rows, 0 AS flagged FROM {t}"
    for t in RAW_TABLES)
