"""Structured Streaming jobs over the dose, shipment and diagnosis feeds."""
