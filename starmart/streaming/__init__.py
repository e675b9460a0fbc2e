"""Structured Streaming jobs that keep warehouse tables up to date as files arrive.

A *stream* takes `(warehouse, landing_dir)` and returns a `DataStreamWriter` for the caller to start
with a trigger of their choice. Its checkpoint is stored in the warehouse alongside its tables. Each
micro-batch is committed exactly once per table, so a restart neither loses nor duplicates rows.

Each stream has a companion batch job that replays stored raw tables through it.
"""
