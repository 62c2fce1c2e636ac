"""Column-level building blocks: parsing, hashed randomness and distribution functions.

All of them are built from Spark SQL expressions, so they run inside
whole-stage code generation and need no Python UDF.
"""
