"""Jobs that load the models into a persisted warehouse."""
