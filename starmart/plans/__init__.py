"""Batch jobs for a private-markets warehouse, where investors commit capital to funds and receive distributions.

A *job* takes `(spark, source_dir)`, reads the raw tables in that directory and returns a DataFrame.
Jobs that write tables also take a `target_dir`; if it is omitted, they write to scratch space.

The `spec_sql` modules define each job's expected output in DuckDB SQL. Only tests run them.
"""
