"""Readers for each event source: tables, the raw data lake, batch exports and the stream."""
