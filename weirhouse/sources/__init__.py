"""Readers and writers for source tables, file formats, persisted tables, topics and databases."""
