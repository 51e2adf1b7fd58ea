"""End-to-end jobs. Each takes DataFrames and a warehouse, writes its tables and is safe to rerun if interrupted."""
