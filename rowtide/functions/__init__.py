"""Column-level helpers: the declared replication schema and cursor predicates."""
