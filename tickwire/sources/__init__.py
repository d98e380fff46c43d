"""Storage layer: Parquet tables, the warehouse layout, JSON exports and databases."""
