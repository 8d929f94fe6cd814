"""Rule-based user-video affinity scoring and the watch histories generated from it."""
