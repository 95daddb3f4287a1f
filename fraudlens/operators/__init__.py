"""DataFrame-to-DataFrame building blocks: corpora, statistics, sampling, features, models, metrics."""
