"""Composed jobs driven by the ledger: ingest, promote, refine, the nightly chain and backlog draining."""
