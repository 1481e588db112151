"""Runnable Spark jobs.

Each job takes a session and the directory of the input tables, and returns a DataFrame. Jobs that
write output also take ``out_dir``. Rerunning a job with the same ``out_dir`` resumes or replaces
its output; if it is omitted, the job writes to a new directory under ``spark.checkpoint.dir``.
"""
