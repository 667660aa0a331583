"""Pipelines for scraped product listings."""
