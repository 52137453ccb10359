"""A validated star schema of listening activity, built and queried with PySpark."""
