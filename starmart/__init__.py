"""Dimensional modelling on Spark: star schemas, slowly changing dimensions and data quality checks.

`functions`, `operators` and `sources` work on any tables. `plans` and `streaming` compose them
into the jobs of a private-markets warehouse.
"""
