"""DataFrame operators: attribute and spatial filters, joins, history merges."""
