"""Structured Streaming jobs over landing ticket scans."""
