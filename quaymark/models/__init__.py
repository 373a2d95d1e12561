"""Statistical models for follow-up analysis of the dashboard metrics."""
