"""Reusable column expressions: text cleaning, list tokens and report formatting."""
