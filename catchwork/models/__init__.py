"""Models that impute missing data and identify where supervisors are needed."""
