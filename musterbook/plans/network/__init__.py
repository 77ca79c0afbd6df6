"""Graph analyses of voice co-occurrence and shared server membership."""
