"""Model training workflows, from a single baseline to the full feature selection job."""
