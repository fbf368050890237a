"""Job entry points. Each takes a SparkSession and a data directory, and returns a DataFrame.

``data_dir`` is an input directory with one ``NAME.parquet`` per table and feed. Jobs that only read stored tables also
accept the root of a saved database. Jobs that write take a ``root``: an empty one is initialised from the tables in
``data_dir``, and an existing one resumes from its latest version. Without a ``root``, they write to a temporary
directory under ``spark.checkpoint.dir`` that is deleted when the application ends. Date and time parameters default to
the current date and time.
"""
