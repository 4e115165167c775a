"""DataFrame-to-DataFrame steps of the sampling workload."""
