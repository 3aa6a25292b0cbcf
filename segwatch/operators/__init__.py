"""DataFrame -> DataFrame operators of the segment anomaly jobs."""
