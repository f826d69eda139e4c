"""Jobs that compose operators into end-to-end pipelines over a directory of tables.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that persist data also accept
``output``, the store location, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
