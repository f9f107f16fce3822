"""Named jobs. Each takes ``(spark, folder)``, reads the tables it needs from ``folder`` with
their declared schemas, and returns a DataFrame without running it.

Modules hold, beside each job, the DuckDB SQL that states the same result over the same tables
(registered as views under their table names); the tests compare the two.
"""
