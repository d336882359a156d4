"""starmill: incremental star-schema loading for vehicle sales on Apache Spark.

Raw CSV lines are landed into a typed table, rows past a text bookmark are
extracted to bronze, refined to silver, merged into four type-1 dimensions and
one fact table, and reported on. Every step is a DataFrame transformation, so
Catalyst plans it and the work scales with the cluster.
"""

__version__ = "0.1.0"
