"""Ready-made jobs: functions of (spark, root) returning DataFrames."""
