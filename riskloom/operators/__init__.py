"""Generic DataFrame operators with no credit-specific logic: they take column names and work on any DataFrame."""
