"""Column expressions shared by the analyses (text cleaning, tokens, times)."""
