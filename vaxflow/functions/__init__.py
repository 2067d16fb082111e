"""Column expressions shared by the jobs: all built-in Spark functions, so
they stay inside whole-stage code generation."""

from vaxflow.functions.dates import (
    age_years, calendar_date, day_start, repair_date_text, weekday_name,
)
from vaxflow.functions.columns import (
    age_band, fill_missing, frequency_label, key_text,
    percent_exact, percent_truncated,
)
