"""Column expressions for business logic shared by reports, models and streaming jobs."""
