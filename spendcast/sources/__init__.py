"""Data sources and storage: tables, files, logs and scratch space."""
