"""Sources and sinks: the given tables, delivered feeds, snapshots and the warehouse."""
