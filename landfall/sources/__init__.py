"""Reading tables, landed files and paged API responses."""
