"""End-to-end jobs: landing, SQL exposure, the report menu and the table-level job runners."""
