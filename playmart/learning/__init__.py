"""Models trained on listening activity, each with its own evaluation metric."""
