"""Readers for the raw archive tables and the stored result tables."""
