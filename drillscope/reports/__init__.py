"""Report rendering as column expressions: per-learner HTML and the cohort Markdown report."""
