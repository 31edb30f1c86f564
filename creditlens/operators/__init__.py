"""Table operators: each takes and returns a DataFrame and is lazy."""
