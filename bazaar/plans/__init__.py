"""Plans: staging, dimensions, facts and the full star build."""
