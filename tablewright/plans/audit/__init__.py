"""Data quality checks for both product and posting inputs."""
