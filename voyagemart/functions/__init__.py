"""Column transforms, written as Spark SQL expressions.

Each function takes SQL expressions (usually column names) and returns one, so they can be composed and
used in ``selectExpr``, ``where``, ``F.expr`` and ``spark.sql``. They use only built-in Spark functions.
"""
