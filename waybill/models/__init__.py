"""Models trained on the event log using MLlib or simple aggregations."""
