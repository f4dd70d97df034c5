"""DataFrame operators of the passenger-flow engine, keyed by site."""
