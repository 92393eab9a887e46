"""Spark jobs for bed-net campaigns and related health registries."""

__version__ = "0.1.0"
