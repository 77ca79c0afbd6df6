"""Table maintenance jobs: merges, summaries, partitioning and copies."""
