"""Ledger of runs and their partitions: storage, resume support and reporting."""
