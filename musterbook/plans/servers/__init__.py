"""Server seasons, factions, sizes and data collection gaps."""
