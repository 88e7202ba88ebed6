"""Jobs over a folder of landing-zone tables; each takes (spark, tables_dir)."""
