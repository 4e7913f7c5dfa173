"""End-to-end jobs: publishing, validation, stock analyses and runs over a folder of tables."""
