"""Structured Streaming jobs: scoring new listings, error and drift
monitors, and incremental loading of CSV exports.  Every job keeps its
progress in a checkpoint folder and can be stopped and restarted."""
