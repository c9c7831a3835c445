"""Clickstream analytics and purchase prediction on Spark.

Layers: raw shop events are validated, cleaned and turned into labelled
feature rows; reports count funnels, shares and per-user behaviour; models
predict purchases with MLlib; streaming jobs ingest and aggregate the live
event feed. Every operator takes and returns DataFrames or Columns.
"""

__version__ = "0.1.0"
