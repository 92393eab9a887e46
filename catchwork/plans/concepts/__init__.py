"""The clinical concept dictionary: imports, links between concepts and name conflicts."""
