"""DataFrame-to-DataFrame operators over incident rows, feed responses and the ledger."""
