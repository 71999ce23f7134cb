"""Polling reports built from the response logs of the language and health APIs."""
