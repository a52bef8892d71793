"""Structured Streaming jobs over the invoice and movement feeds."""
