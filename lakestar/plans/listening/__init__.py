"""Listening service: song catalogue and app event log -> listening star,
keyed lookup tables and usage reports."""
