"""The racing lakehouse jobs, each a function of (spark, tables folder)."""
