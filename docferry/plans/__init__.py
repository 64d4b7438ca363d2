"""End-to-end loads: read settings, populate the target, update the ledger and validate."""
