"""Multi-step replication jobs that write: steps, gated runs, drains, backfills and sinks."""
