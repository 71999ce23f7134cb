"""The daily language refresh, the hourly status refresh, and the load steps that write their records."""
