"""railpulse: rail-delay analytics and forecasting on Spark DataFrames.

The package turns landed departure-board and station-lookup responses into clean delay
observations, keeps a station dimension, measures how peak hours and the bottleneck raise
delays, computes geographic zone influence, and trains a weighted three-member regression
ensemble that forecasts journey delays with intervals and recommended actions.

Layout:

- ``functions``: Column builders (geography, time, delay arithmetic, seeded randomness).
- ``sources``: readers, payload parsers and table writers.
- ``operators``: DataFrame-to-DataFrame transformations grouped by subject.
- ``ensemble``: MLlib members, weighting, scoring and model persistence.
- ``plans``: jobs that read named tables from a folder and run one operator chain each.
- ``streaming``: Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
