"""DataFrame-to-DataFrame operators: ingest, audits, rolling features,
training data, the volume model and request scoring."""
