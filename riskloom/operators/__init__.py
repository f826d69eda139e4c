"""Generic DataFrame transformations that take column names and contain no lending-specific logic."""
