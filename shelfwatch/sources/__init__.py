"""Data sources and sinks: table schemas, the warehouse directory, id files and staging storage."""
