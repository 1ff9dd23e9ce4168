"""Data sources and sinks: raw deliveries, input tables, published tables and the catalog."""
