"""Reports, fact analytics, data-quality checks and whole jobs."""
