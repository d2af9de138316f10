"""Data quality: rule suites, profiling, drift detection, and traffic and stream health checks."""
