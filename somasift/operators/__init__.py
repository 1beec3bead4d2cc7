"""DataFrame transformations composed by the jobs in `somasift.plans`."""
