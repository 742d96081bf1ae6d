"""Clinical-study and specimen warehousing on PySpark.

Ingests three feeds: subject identities as JSON, case report forms as CSV, and the relational
tables of a specimen lab. Publishes validated, pseudonymized, analysis-ready tables.
"""

__version__ = "0.1.0"
