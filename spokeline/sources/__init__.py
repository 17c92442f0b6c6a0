"""Sources and sinks: the landing zone, layer tables, snapshots, the ledger log and the feed."""
