"""Jobs over the loan tables: each function takes a session and the folder that
holds the tables, reads what it needs with explicit schemas and returns the
result as a DataFrame (writing tables, files or models where the job does)."""
