"""Approximate queries based on mergeable sketches and sampling."""
