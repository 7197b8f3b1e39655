"""Ready-made jobs over a folder of Parquet tables.

Each public function takes ``(spark, tables_dir)`` plus optional parameters
and returns the job's result as a DataFrame.  Where the result can be stated
in plain SQL, the module also carries that statement as a constant ending in
``_SQL``; it reads the same tables as views named after them and serves as an
independent check of the DataFrame job.
"""
