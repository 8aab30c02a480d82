"""pitchframe: football analytics as Spark DataFrame jobs.

Results, market values, transfers, season statistics, expected-goals feeds
and fetched provider pages are read as tables and turned into standings,
progressions, match logs, leaderboards, market summaries and nested team
reports for any number of clubs, leagues and seasons.
"""

__version__ = "0.1.0"
