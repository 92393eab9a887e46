"""The household registry and data quality checks on the registrations used for planning."""
