"""Read-only data quality checks for deliveries, raw rows, stored trips and issued keys."""
