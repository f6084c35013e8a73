"""Lightweight models stored as tables, fitted with aggregations and applied with joins."""
