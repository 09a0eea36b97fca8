"""Reading input tables and reading or writing staging and country tables."""
