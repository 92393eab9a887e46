"""Metadata pulled from the health systems as JSON pages."""
