"""Built-in jobs that run on a data directory, each a function of ``(spark, data_dir)``.

Jobs only connect tables to the library's operators, using default settings. Any output is written
to a new directory under ``spark.checkpoint.dir``, leaving the data directory unchanged. Jobs that
can be expressed in plain SQL have an accompanying NAME.sql file; see `statements`.
"""
