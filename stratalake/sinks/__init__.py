"""Writers: landed bronze JSON-array files and table overwrites."""
