"""Rollout reports: lead time to production and change failure rate."""
