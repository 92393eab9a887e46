"""Outcomes of outbox requests, derived from the delivery log."""
