"""Ingest raw feeds into typed tables: bars, CSV downloads, JSON profiles and macro series."""
