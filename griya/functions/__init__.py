"""Row-level rules implemented as Spark SQL expressions.

Each function takes SQL expressions (usually column names) and returns an expression for use with
``selectExpr``, ``where`` or ``pyspark.sql.functions.expr``. This sends an expression tree with hundreds
of nodes to the JVM in a single call, and the same expression works in both batch and streaming jobs.
"""
