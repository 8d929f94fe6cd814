"""Video graph analytics: co-viewing and centrality."""
