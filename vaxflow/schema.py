"""Schemas of the raw campaign tables and of the clean tables the reports use.

Raw tables arrive as the campaign's spreadsheet sheets saved to Parquet:
sheet and column names are lower case with spaces written as ``_``, dates
are ``timestamp_ntz`` cells at midnight, and nothing is cleaned.  The clean
schema is what the load job writes and what the reports were written
against.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
TS = T.TimestampNTZType()
D = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The twelve raw tables, in the order the load reads them.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "vaccinetype": _struct(("id", S), ("name", S), ("doses", I), ("tempmin", I), ("tempmax", I)),
    "manufacturer": _struct(("id", S), ("country", S), ("phone", S), ("vaccine", S)),
    "symptoms": _struct(("name", S), ("criticality", I)),
    "vaccinationstations": _struct(("name", S), ("address", S), ("phone", S)),
    "patients": _struct(("ssno", S), ("name", S), ("date_of_birth", TS), ("gender", S)),
    "staffmembers": _struct(("social_security_number", S), ("name", S), ("date_of_birth", TS),
                            ("phone", S), ("role", S), ("vaccination_status", I), ("hospital", S)),
    "shifts": _struct(("station", S), ("weekday", S), ("worker", S)),
    "vaccinebatch": _struct(("batchid", S), ("amount", I), ("type", S), ("manufacturer", S),
                            ("manufdate", TS), ("expiration", TS), ("location", S)),
    "transportation_log": _struct(("batchid", S), ("departure", S), ("arrival", S),
                                  ("datedep", TS), ("datearr", TS)),
    "vaccinations": _struct(("date", TS), ("location", S), ("batchid", S)),
    "vaccinepatients": _struct(("date", TS), ("location", S), ("patientssno", S), ("entered", TS)),
    "diagnosis": _struct(("patient", S), ("symptom", S), ("date", S)),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Events planned for the coming weeks: not part of the campaign's records, so no load writes them.
RAW_SCHEMAS["planned_vaccinations"] = _struct(("date", TS), ("location", S), ("type", S))

# Raw table name -> clean table name, where they differ.
TABLE_RENAMES = {"transportation_log": "transportationlog"}

# (raw table, raw column) -> clean column name, where they differ.
COLUMN_RENAMES = {
    ("patients", "date_of_birth"): "birthday",
    ("manufacturer", "id"): "manuid",
    ("vaccinetype", "id"): "vaccineid",
    ("staffmembers", "social_security_number"): "ssno",
    ("staffmembers", "date_of_birth"): "birthday",
    ("staffmembers", "vaccination_status"): "vaccinestatus",
    ("staffmembers", "hospital"): "station",
    ("vaccinations", "location"): "station",
    ("vaccinepatients", "patientssno"): "patient",
}

# Raw timestamp columns that only carry a calendar date.
DATE_COLUMNS = {"date_of_birth", "date", "datearr", "datedep", "manufdate", "expiration"}

# The thirteen clean tables in parent-first load tiers.
LOAD_TIERS: tuple[tuple[str, ...], ...] = (
    ("manufacturer", "vaccinetype", "vaccinationstations", "patients", "symptoms"),
    ("vaccinebatch", "staffmembers", "diagnosis"),
    ("transportationlog", "shifts", "vaccinations"),
    ("vaccinepatients",),
    ("workon",),
)

CLEAN_TABLES: tuple[str, ...] = tuple(t for tier in LOAD_TIERS for t in tier)

# Inferred primary keys of the raw tables (transportation_log has none).
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "vaccinetype": ("id",),
    "manufacturer": ("id",),
    "symptoms": ("name",),
    "vaccinationstations": ("name",),
    "patients": ("ssno",),
    "staffmembers": ("social_security_number",),
    "vaccinebatch": ("batchid",),
    "shifts": ("station", "weekday", "worker"),
    "vaccinations": ("date", "location"),
    "vaccinepatients": ("date", "location", "patientssno"),
    "diagnosis": ("patient", "symptom", "date"),
}

# Inferred references: (child table, child columns, parent table, parent columns).
FOREIGN_KEYS: tuple[tuple[str, tuple[str, ...], str, tuple[str, ...]], ...] = (
    ("manufacturer", ("vaccine",), "vaccinetype", ("id",)),
    ("vaccinebatch", ("type",), "vaccinetype", ("id",)),
    ("vaccinebatch", ("manufacturer",), "manufacturer", ("id",)),
    ("vaccinebatch", ("location",), "vaccinationstations", ("name",)),
    ("staffmembers", ("hospital",), "vaccinationstations", ("name",)),
    ("shifts", ("station",), "vaccinationstations", ("name",)),
    ("transportation_log", ("departure",), "vaccinationstations", ("name",)),
    ("transportation_log", ("arrival",), "vaccinationstations", ("name",)),
    ("vaccinations", ("location",), "vaccinationstations", ("name",)),
    ("shifts", ("worker",), "staffmembers", ("social_security_number",)),
    ("transportation_log", ("batchid",), "vaccinebatch", ("batchid",)),
    ("vaccinations", ("batchid",), "vaccinebatch", ("batchid",)),
    ("vaccinepatients", ("patientssno",), "patients", ("ssno",)),
    ("diagnosis", ("patient",), "patients", ("ssno",)),
    ("diagnosis", ("symptom",), "symptoms", ("name",)),
    ("vaccinepatients", ("date", "location"), "vaccinations", ("date", "location")),
)

# The station that takes a large share of all doses; reports on load
# per station call it out.
HUB_STATION = "Harbour Arena Vaccination Hub"

# Age bands of the coverage analyses, lowest first.
AGE_BANDS = ("0-9", "10-19", "20-39", "40-59", "60+")

# Vaccine types the symptom frequency matrix reports, one column each.
VACCINE_TYPES = ("V01", "V02", "V03")


def clean_type(table: str, column: str, dtype: T.DataType) -> T.DataType:
    """The clean type of a raw column: date-carrying timestamps become dates."""
    if table == "diagnosis" and column == "date":
        return D
    if isinstance(dtype, T.TimestampNTZType) and column in DATE_COLUMNS:
        return D
    return dtype


def clean_table_name(raw_table: str) -> str:
    return TABLE_RENAMES.get(raw_table, raw_table)


def clean_column_name(raw_table: str, column: str) -> str:
    return COLUMN_RENAMES.get((raw_table, column), column)
