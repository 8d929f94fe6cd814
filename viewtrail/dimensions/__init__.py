"""Dimension tables used to generate watch history: categories, quotas and interests."""
