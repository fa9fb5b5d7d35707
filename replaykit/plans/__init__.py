"""Jobs of ``(spark, tables_dir)``: each reads the input tables it needs from a
folder of Parquet tables and returns its result as a DataFrame. Jobs that write
tables put them in a fresh folder under the session's ``spark.checkpoint.dir``
and return what they read back."""
