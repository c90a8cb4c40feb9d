"""Models trained on a graph and its communities."""
