"""Bronze-to-silver cleaning queries."""
