"""Machine learning models, each trained on aggregated records rather than individual rows."""
