"""Maintenance jobs for the base tables and the tables derived from the watch history."""
