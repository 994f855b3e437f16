"""End-to-end jobs over a folder of input tables.

Each public job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` (one Parquet table per name) and returns a DataFrame. Jobs that
store results write them under the session's working folder
(:mod:`eventide.session`).
"""
