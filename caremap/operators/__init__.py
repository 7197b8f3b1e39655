"""DataFrame operators of the registry pipeline."""
