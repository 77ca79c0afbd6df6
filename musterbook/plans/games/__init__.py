"""Reports on members' game activity."""
