"""Query plan helpers that keep large and skewed data distributed across the cluster."""
