"""Scalar column helpers shared by the reports: calendar literals, money,
hashing and tokenizing, all built from ``pyspark.sql.functions`` so they stay
inside generated code."""
