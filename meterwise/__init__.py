"""PySpark operators and jobs for hourly metered energy data.

Readings of building meters are typed, joined to building metadata and to
gap-filled site weather with lags, aligned to each site's inferred local
clock, tagged for faulty meters, turned into model features and profiled,
all as lazy DataFrame plans that Spark distributes.
"""

__version__ = "0.1.0"
