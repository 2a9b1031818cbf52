"""DataFrame transformations composed by the jobs in `termcast.plans`."""
