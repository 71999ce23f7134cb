"""Build, export and audit the service catalog."""
