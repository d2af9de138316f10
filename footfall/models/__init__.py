"""Models built from event data. Each is trained on historical data and evaluated on later data."""
