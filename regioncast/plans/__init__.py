"""End-to-end jobs.  Each takes ``(spark, data_dir)`` plus keyword parameters and returns a lazy
DataFrame (jobs that must write side tables or models do so before returning)."""
