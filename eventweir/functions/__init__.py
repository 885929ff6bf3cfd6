"""Scalar functions.

Each takes Spark SQL expression strings and returns one, for use in `selectExpr`, `where`, `expr`
or `spark.sql`. They use only built-in functions, so they run entirely in the JVM, and none
depends on the session time zone.
"""
