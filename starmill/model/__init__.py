"""Business rules of the sales star schema, implemented as DataFrame transformations."""
