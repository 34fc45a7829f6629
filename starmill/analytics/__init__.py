"""Reports and models built on the star schema. Each takes a stored or derived ``Star``."""
