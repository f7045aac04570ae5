"""End-to-end jobs.  Each public job is a function of ``(spark, data_dir)`` returning a DataFrame."""
