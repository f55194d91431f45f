"""Jobs and reports. Each takes a SparkSession and a data directory and returns its result as a DataFrame.

Jobs that write output also accept an ``output_dir``, which defaults to a new directory under
the session's ``spark.checkpoint.dir``. The ``*_sql`` modules provide reference implementations in
DuckDB SQL that the tests compare results against.
"""
