"""Jobs over the forum tables; each takes (spark, tables_dir) and returns a DataFrame."""
