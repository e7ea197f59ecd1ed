"""DataFrame operators: parsing, type 2 history, merges, summaries and checks."""
