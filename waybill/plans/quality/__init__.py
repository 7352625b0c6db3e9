"""Data quality checks on the event feed: rule violations, schema drift, late data and spikes."""
