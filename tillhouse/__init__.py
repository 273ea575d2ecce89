"""Tillhouse: a retail sales warehouse on PySpark.

Ingests, cleans and validates article, customer and transaction files, maintains a Parquet star
schema and runs analytical queries against it.
"""

__version__ = "0.1.0"
