"""Ready-made jobs.  Each takes a session and the folder holding the landed
tables (``<name>.parquet``) and returns its result as a DataFrame."""
