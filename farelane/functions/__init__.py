"""Business rules as column expressions, shared by batch and streaming jobs."""
