"""DataFrame operators: nesting, columns, joins and counts, merges, layout."""
