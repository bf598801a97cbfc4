"""Scalar SQL expression builders.

Each function takes and returns Spark SQL strings, for use in ``selectExpr``, ``where``, ``F.expr``
or ``spark.sql``. Strings are easy to compose and reach the JVM in a single call, which keeps query
planning fast for this library's wide projections.
"""
