"""Named jobs.  Each takes ``(spark, data_dir)``, reads the fleet tables in
``data_dir`` and returns the job's result as a DataFrame."""
