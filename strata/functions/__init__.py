"""Column expressions shared by the jobs: text normalisation, parsing, geography, JSON."""
