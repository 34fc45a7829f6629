"""Jobs that set up, load and maintain a persisted warehouse."""
