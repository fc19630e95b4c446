"""Jobs that read tables from the given locations, apply the operators and write the results."""
