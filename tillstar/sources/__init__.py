"""Storage layer: lake layout, tables, catalog registration and schema tracking."""
