"""Domain-independent DataFrame operators: ranking, profiling, encoding and metrics."""
