"""I/O for raw feeds, the landing zone, manifests and current-state tables."""
