"""touchline: football match analytics on Spark.

Raw feeds of competitions, matches, events, lineups and freeze frames are
loaded with lineage (bronze), cleaned into typed, deduplicated tables
(silver) and aggregated into team, player and match summaries, reports and
insights (gold). Every step is a DataFrame transformation, so one code path
serves a single tournament or many seasons on a large cluster.
"""

__version__ = "0.1.0"
