"""DataFrame-to-DataFrame operators: ingest, text scoring, aggregation, scaling, panel, models."""
