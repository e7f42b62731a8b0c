"""Writers for Parquet tables with atomic commits and for XML exports."""
