"""Data quality checks for the feed and warehouse. Findings are reported and never fail the job."""
