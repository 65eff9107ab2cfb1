"""Reports over the stored catalogue. Each takes stored tables as DataFrames and parses the documents once."""
