"""Table plans: the metrics table and the jobs that load and maintain it."""
