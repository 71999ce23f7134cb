"""Models trained on the catalog and status history. Each is fitted by aggregation and saved as a small table."""
