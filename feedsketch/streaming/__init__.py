"""The feed's reports kept current from a stream of landed files."""
