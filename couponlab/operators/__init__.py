"""DataFrame operators: splits, group counts, features, models, metrics, reports."""
