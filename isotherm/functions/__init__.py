"""Column expressions shared by the jobs: parsing, validity rules and text formatting."""
