"""Reading raw feeds and writing ledger tables."""
