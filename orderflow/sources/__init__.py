"""Readers and writers for tables, the archive, topics, document stores and import/export files."""
