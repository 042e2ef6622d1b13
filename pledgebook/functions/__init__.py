"""Scalar and aggregate helpers that build Spark SQL expressions.

Expressions are plain strings, so the same definition works in `where`, `selectExpr`, `expr` and `spark.sql`, and
each expression is sent to the JVM in a single call.
"""
