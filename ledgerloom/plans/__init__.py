"""End-to-end jobs. Each writes several tables and publishes them together."""
