"""Scalar functions as Spark SQL expressions.

Every function here takes and returns SQL strings, for use in ``selectExpr``, ``where`` or ``expr``. A record
layout expands to hundreds of operators, which Spark can parse from a string in a single call.
"""
