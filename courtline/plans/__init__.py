"""The pipeline stages: bronze landing, silver history, gold summaries, reports."""
