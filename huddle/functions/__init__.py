"""Column expressions for ids, names, heights, dates and teams."""
