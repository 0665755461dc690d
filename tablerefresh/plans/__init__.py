"""Plans: the full refresh and the jobs over the incident tables."""
