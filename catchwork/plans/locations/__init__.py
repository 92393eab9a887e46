"""Sync the organisation hierarchy to the clinical system's locations."""
