"""Registry business rules as DataFrame transformations, shared by batch and streaming jobs."""
