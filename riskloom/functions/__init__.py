"""Builders for scalar Spark SQL expression strings.

Feature tables have hundreds of columns. SQL strings send an entire projection to the JVM in one call, whereas
the equivalent ``Column`` tree would take thousands. Pass the results to ``selectExpr``, ``where`` or
``pyspark.sql.functions.expr``. Arguments are also SQL strings, so the functions can be composed.
"""
