"""JSON Schema data contracts for the two built-in products, and contract validators."""
