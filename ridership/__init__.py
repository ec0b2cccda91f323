"""Bike-share trip analytics on Spark.

Loads the monthly JSON trip feed or the typed trip history, narrows trips by
district and season, and reports busiest stations, trip counts, shares, mean
durations and monthly totals, together with city-wide flow, rider, data
quality and streaming views. Every operator is a DataFrame transformation built
from Spark's own functions.
"""

__version__ = "0.1.0"
