"""Status history maintenance and reliability reports."""
