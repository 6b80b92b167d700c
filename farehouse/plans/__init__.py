"""Jobs that modify the warehouse. Each publishes its tables atomically and is safe to interrupt and rerun."""
