"""Storage I/O for CSV deliveries, warehouse tables and the serving database."""
