"""Scalar and aggregate expression builders.

Each helper takes Spark SQL expression strings and returns one for use in ``selectExpr``, ``where``
or ``spark.sql``. They use only built-in functions, so they run inside generated JVM code.
"""
