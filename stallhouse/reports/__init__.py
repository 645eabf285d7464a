"""Read-only reports on sales, customers, traffic, the catalogue, data quality and capacity."""
