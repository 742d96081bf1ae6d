"""Data quality reports that explain which rows the loads reject, drop or duplicate."""
