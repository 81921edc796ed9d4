"""DataFrame-to-DataFrame operators: staging, models, metrics, quality, health."""
