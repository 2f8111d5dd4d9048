"""Column expressions shared by operators: parsing, probabilities, safe arithmetic."""
