"""vaxflow: Spark jobs for running and auditing a vaccination campaign.

The package reads the campaign's raw tables (stations, patients, staff, duty
roster, vaccine batches, shipment legs, vaccination events, dose records and
diagnoses), cleans them into the schema the reports use, loads them, and
answers the campaign's operational and analytical questions.  Every job is a
function that takes a SparkSession and the folder holding the raw tables and
returns a lazy DataFrame, so Catalyst plans each report as a whole.
"""

__all__ = ["schema", "session"]
