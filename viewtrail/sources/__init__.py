"""Readers and writers for file formats, deliveries, scratch storage and versioned tables."""
