"""quakelake: a Spark-native lakehouse for geolocated event feeds.

Raw GeoJSON feed responses land as bronze features, are flattened and
cleaned into an append-only event log (silver), enriched with the country of
the nearest gazetteer place and a significance class (gold), published to a
serving table, and used to train a significance classifier.

Every job is a function from DataFrames (or table paths) to DataFrames, built
only from the public DataFrame, Structured Streaming and MLlib APIs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
