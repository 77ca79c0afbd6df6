"""Reports on member profiles, roles and membership changes."""
