"""DataFrame transformations of the retention workload."""
