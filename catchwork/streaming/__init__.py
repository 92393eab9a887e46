"""Structured Streaming jobs that incrementally update tables as uploads and responses arrive."""
