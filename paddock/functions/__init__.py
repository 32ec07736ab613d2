"""Column expressions shared by the jobs: safe parsing, text and hashing."""
