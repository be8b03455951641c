"""Read the marketplace's source feeds and persist tables on shared storage."""
