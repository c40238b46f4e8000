"""Hour-of-day trip analytics on Spark.

The library turns landing CSV files of yellow-taxi trip records into counts of
trips per pickup hour, stores those counts as runs in a result table, and
answers full and single-hour lookups against the stored history. Every job is a
DataFrame plan: importing the package starts no Spark session and does no I/O.
"""

__version__ = "0.1.0"
