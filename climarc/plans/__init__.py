"""End-to-end jobs.  Each takes ``(spark, data_dir)`` -- the folder holding
the input tables -- plus optional parameters, and returns a DataFrame.  Jobs
that store results write snapshots to a ``TableStore`` (by default under the
session's ``spark.checkpoint.dir``) and return the stored rows."""
