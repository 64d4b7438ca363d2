"""Source-to-target reconciliation, from control totals down to individual fields."""
