"""Readers for the campaign's inputs: Parquet tables, CSV exports and rosters, and JSON snapshots."""
