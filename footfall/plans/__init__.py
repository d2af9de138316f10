"""Batch load plans that build the warehouse tables and apply incoming corrections."""
