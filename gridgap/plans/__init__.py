"""Models and reports. Each public query is a function of (spark, base_dir)."""
