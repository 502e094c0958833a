"""Table definitions for every layer, with their types, comments and governance tags."""
