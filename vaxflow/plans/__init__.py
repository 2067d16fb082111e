"""The campaign's jobs: cleaning, loading, audits, reports and analyses.

Each public job takes a SparkSession and the folder holding the raw tables
(plus optional parameters) and returns a DataFrame.
"""
