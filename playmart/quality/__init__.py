"""Data quality checks for raw deliveries, staging tables and the star schema."""
