"""Column expressions: cleaning rules, calendar parts and landing names.

Every function returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""
