"""Column-level functions: parsing, normalising, exact rounding and features.

All are built from Spark's own expressions so they stay inside whole-stage
code generation; none is a Python UDF.
"""
