"""Named jobs: each takes (spark, data_dir), reads its tables and returns a DataFrame."""
