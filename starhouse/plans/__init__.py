"""Load plans: jobs that chain operators and write their results. Each job is safe to rerun."""
