"""Jobs that load, update and repair the warehouse."""
