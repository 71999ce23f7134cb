"""Jobs and reports.

Functions that take ``(spark, data_dir)`` read their input tables from that directory and return the result. Those that
write also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Inputs are never modified.
"""
