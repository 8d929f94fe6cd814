"""The ten standard viewing reports."""
