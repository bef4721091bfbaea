"""Jobs of the banking warehouse, each a function of (spark, folder)."""
