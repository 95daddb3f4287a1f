"""fraudlens: Spark-native analytics for finding fraud and spam in large collections of SMS messages.

The library is a set of functions from DataFrames to DataFrames. ``sources`` ingests raw exports into
clean tables, ``functions`` holds column expressions (tokenizers, hashes, parsers), ``operators`` holds
corpus, feature, model, metric and similarity building blocks, ``plans`` composes them into named jobs
that read a folder of Parquet tables, and ``streaming`` runs the incremental versions of those jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
