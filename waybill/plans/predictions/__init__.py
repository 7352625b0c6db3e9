"""Models trained on the stored event log, with their evaluation metrics."""
