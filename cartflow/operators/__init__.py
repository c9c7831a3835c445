"""DataFrame operators: validation, enrichment, aggregates, sampling, vectors, metrics, models."""
