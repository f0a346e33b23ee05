"""DataFrame operators: preparation, profiling, screening, model metrics and run history."""
