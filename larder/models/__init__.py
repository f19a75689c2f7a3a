"""Model definitions, persistence and discovery."""
