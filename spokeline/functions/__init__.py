"""Column functions: epoch text, JSON kinds and text folding."""
