"""Jobs that read and write tables: ingest, features, training, the whole
chain, incremental updates, and ready-to-run jobs over a folder of tables."""
