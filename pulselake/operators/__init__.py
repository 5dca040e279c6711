"""The analyses: functions from input DataFrames to a lazy result DataFrame."""
