"""Ready-to-run jobs.

Every job takes ``(spark, data_dir)``, reads the landed datasets in ``data_dir`` and returns a DataFrame. Jobs
that also write data accept the output location as a keyword argument, which defaults to the run's scratch
directory.

Each ``*_sql`` module holds DuckDB reference queries for the matching job module. The tests compare their results.
"""
