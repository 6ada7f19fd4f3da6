"""Join strategies and multi-step jobs that write intermediate tables."""
