"""Reports on listeners, sessions, songs and artists."""
