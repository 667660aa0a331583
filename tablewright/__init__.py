"""Cleaning, profiling and reporting of scraped product listings and job postings on Spark."""

__version__ = "0.1.0"
