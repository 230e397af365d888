"""Data quality reports for raw feeds, deliveries and standardized records."""
