"""delayflow: public-transport delay analytics on Spark.

The library turns raw vehicle-observation messages into refined stop visits,
publishes an archive feed and a labelled training feed, trains an online linear
delay model one gradient step per micro-batch, and fits a regression tree.
Every job is written with DataFrames, Structured Streaming and Spark ML, so the
same code runs a backfill over a whole log or a live stream one batch at a time.
"""

__version__ = "0.1.0"
