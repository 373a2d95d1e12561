"""Business measures, each defined once and reusable with any grouping and filters."""
