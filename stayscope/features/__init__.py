"""Feature transformations that are fitted on training data and applied to any dataset."""
