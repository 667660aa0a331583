"""ETL jobs for scraped job postings."""
