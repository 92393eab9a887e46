"""DataFrame operations that Spark lacks or that must handle data skew (one key can hold a third of the rows)."""
