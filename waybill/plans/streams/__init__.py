"""Additional streaming jobs, each run until it has consumed the entire topic dump."""
