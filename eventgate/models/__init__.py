"""Models trained on historical events. Each model is a DataFrame, so it can be saved and loaded like any table."""
