"""Resumable pipelines whose jobs exchange data through output directories."""
