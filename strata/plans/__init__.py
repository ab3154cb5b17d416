"""End-to-end jobs: the layered refresh, incremental maintenance and restarts."""
