"""Audience analytics: breakdowns, profiles and trends."""
