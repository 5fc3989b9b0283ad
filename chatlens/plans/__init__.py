"""Jobs: each reads the named tables from one folder and returns its result."""
