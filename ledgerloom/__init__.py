"""Spark-native loading and reporting for household bank ledgers and listening history.

The package reads bank statement downloads and stored ledgers, classifies
transactions with ordered, user-supplied rules, rolls labels up into budget
groups and reports monthly totals; it also flattens recently-played payloads
into a play fact with album and artist dimensions. Every job is a Spark
DataFrame plan: nothing passes whole through the driver.
"""

__version__ = "0.1.0"
