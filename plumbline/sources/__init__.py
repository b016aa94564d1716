"""Table sources and sinks: schema definitions, CSV exports, Parquet directories and published outputs."""
