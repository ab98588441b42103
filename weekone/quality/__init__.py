"""Input data quality reports and reconciliations between feature computation methods."""
