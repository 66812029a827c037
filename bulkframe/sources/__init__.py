"""Table sources and sinks: input tables, the partitioned tenant store and COPY CSV files."""
