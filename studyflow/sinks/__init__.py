"""Writers: the catalog target, relational databases and CSV exports."""
