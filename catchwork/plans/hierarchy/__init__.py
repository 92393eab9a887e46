"""The organisation unit hierarchy: country, zones, districts, facilities, catchment areas and lower levels."""
