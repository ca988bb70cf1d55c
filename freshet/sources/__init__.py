"""Readers, writers and table storage. Stored data is immutable: this package never overwrites or deletes files."""
