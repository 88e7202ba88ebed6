"""Readers and writers: landing tables, landed JSON and the curated store."""
