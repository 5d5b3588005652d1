"""pricecraft: daily stock and ETF price analytics on Spark.

The package turns raw per-symbol price lines into typed bars, adds rolling
per-symbol features (trailing mean volume, exact trailing median adjusted
close), builds training data for a random-forest model of volume, tunes,
fits and saves that model, and answers prediction requests in
batch or as a Structured Streaming job.

Every function takes and returns Spark DataFrames; reading and writing
happens only in ``pricecraft.sources`` and ``pricecraft.plans``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
