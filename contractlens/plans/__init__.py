"""Jobs: each function takes (spark, location) and returns one report's rows."""
