"""Restaurant recommendations for a single user or for all users in one batch job."""
