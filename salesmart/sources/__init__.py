"""Readers for the raw tables and the store of mart objects."""
