"""DataFrame-to-DataFrame operators: positions, skew-aware joins, mapping, checks, lookups, loads."""
