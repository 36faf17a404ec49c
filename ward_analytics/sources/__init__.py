"""Reading and storing the hospital tables."""
