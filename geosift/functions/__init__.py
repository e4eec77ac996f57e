"""Column functions: geometry parsing, export and measures; property typing."""
