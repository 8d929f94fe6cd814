"""Validation of raw users, videos and views, and data quality audits of existing tables."""
