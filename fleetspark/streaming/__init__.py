"""Structured Streaming jobs that update warehouse tables as Parquet files arrive in a landing zone.

Each write either commits its batch ID together with its rows or is idempotent, so a restart
neither loses nor duplicates rows. No stream uses a watermark, because records can arrive months
late and must still be processed.
"""
