"""Scalar helpers composed of Spark built-in functions so that they benefit from code generation.

Each takes and returns SQL expression strings for use in ``selectExpr``, ``where`` or ``expr``.
The helpers are applied to dozens of columns at once, and a string needs only one JVM call,
whereas a ``Column`` expression tree needs several per node.
"""
