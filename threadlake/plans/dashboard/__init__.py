"""Dashboard panel queries."""
