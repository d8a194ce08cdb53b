"""Structured Streaming jobs over the parcel estimate delivery feed."""
