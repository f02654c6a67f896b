"""Named jobs over the landed tables, each a function of (spark, tables folder)."""
