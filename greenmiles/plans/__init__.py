"""Query plans: ledger runs and the reports built on them."""
