"""chorus: audience-comment sentiment analytics on Spark.

Landed API response pages (search, channel, playlist and comment pages) are flattened into typed
tables, merged by key into a versioned store of channels, videos and scored comments, and then
summarised per video and per channel. Every operator takes and returns DataFrames, so the same
code runs on a laptop session or a large cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
