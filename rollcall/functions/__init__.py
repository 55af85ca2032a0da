"""Column expressions: validators, body and page extraction, CSV line fields, verdicts.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it runs inside the JVM under whole-stage code generation.
"""
