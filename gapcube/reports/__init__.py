"""Reports for readers and editors, built on the aggregated counts and person profiles."""
