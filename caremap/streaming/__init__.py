"""Change-feed reading, merging and streaming sync of the registry copy."""
