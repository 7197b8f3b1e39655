"""Column builders shared by the operators.

Everything here returns a ``pyspark.sql.Column`` made of built-in functions, so
callers stay inside whole-stage code generation.
"""
