"""Predefined jobs that run on a directory of Parquet tables.

Every public function in the job modules is a job. It takes ``(spark, data_dir)`` and returns
its result as a DataFrame. Jobs that write output also take ``output_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``.

Where a job can be expressed in plain DuckDB SQL, ``<module>_sql`` defines a reference query under
the job's name in upper case. The tests compare each job's result with its reference query.
"""
