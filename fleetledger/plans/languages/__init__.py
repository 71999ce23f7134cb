"""Reports on the languages that services are written in."""
