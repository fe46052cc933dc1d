"""Declared schemas, readers, ingestion jobs and report sinks."""
