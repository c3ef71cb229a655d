"""Structured Streaming versions of the refresh and extraction jobs.

All of them read landed files with an explicit schema, keep progress in a
checkpoint folder and write idempotently, so a stop and restart at any point
neither loses nor duplicates rows.
"""
