"""Jobs over a folder of landed tables: each takes (spark, tables_dir) and returns a DataFrame."""
