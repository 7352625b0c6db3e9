"""Vehicle utilization, overloading and handovers."""
