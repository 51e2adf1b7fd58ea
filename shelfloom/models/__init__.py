"""Models trained on the stored catalog. Per-word and per-category parameters are DataFrames, so they scale with the data."""
