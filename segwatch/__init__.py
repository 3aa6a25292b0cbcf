"""segwatch: segment anomaly detection on Spark.

Finds segments of a large sales-order table whose daily behaviour is unusual:
it discovers low-cardinality pairs of categorical dimensions, aggregates their
daily order count, price and financial risk, builds a normalised time series
per segment, removes trend and weekly seasonality, and scores every
segment-day by how badly an LSTM autoencoder reconstructs it.

Every step is a DataFrame -> DataFrame function; :mod:`segwatch.plans.jobs`
holds the ready-made jobs that read the raw tables from a folder.
"""

__version__ = "0.1.0"
