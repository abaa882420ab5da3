"""Structured Streaming jobs.

Each ``start_*`` function starts a job and returns its ``StreamingQuery``. Checkpoints are stored alongside the
job's output, so restarting with the same directory resumes the job. Each function that takes
``(spark, data_dir)`` runs a job until it has processed all available data there, then returns its output.
"""
