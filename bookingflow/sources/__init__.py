"""Reading exports and stored tables, and writing tables back."""
