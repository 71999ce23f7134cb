"""Structured Streaming versions of the refresh jobs and reports.

Rows can arrive days late and must not be dropped, so a watermark cannot be used to evict state. Instead of a state
store, each job keeps its state in time-partitioned published tables, and a micro-batch reads only affected partitions.
"""
