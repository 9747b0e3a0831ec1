"""End-to-end jobs: each reads the landed tables under a data folder and runs one operator."""
