"""courtline: box-score pipelines on Spark.

Raw paged API responses are landed as snapshots (bronze), refined into an
append-only history of stat-line versions (silver), summarised into
player-season and team-season tables (gold), and analysed in reports.
"""
