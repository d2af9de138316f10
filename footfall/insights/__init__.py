"""Visitor analytics: user journeys, customer value, advertising and products."""
