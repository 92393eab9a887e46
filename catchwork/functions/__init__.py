"""Column expressions for net allocation and for handling names, text, timestamps, CSV and JSON."""
