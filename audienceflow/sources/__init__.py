"""Sources: the landing feed (CSV or Parquet) and the job's input tables."""
