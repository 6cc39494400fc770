"""Jobs that maintain the fetch logs and schedule work for the fetcher."""
