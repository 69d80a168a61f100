"""Readers for landed feeds and raw tables."""
