"""Idempotent writers for tables, reports, the request outbox and the account ledger."""
