"""Structured Streaming jobs: duplicate-free sales, daily totals with a
lateness allowance, and scoring of newly screened people.

Every job reads its source as a file stream with an explicit schema, keeps
progress and operator state in a checkpoint folder and writes through a sink
that tolerates replays (the file sink's commit log, or whole-table
replacement per batch), so a restart after a stop emits nothing twice.
"""
