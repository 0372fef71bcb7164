"""DataFrame operators: cleaning, quality rules, market tables, search and scoring."""
