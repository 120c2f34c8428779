"""Account-level analyses: profiles, duplicates, networks and integrity checks on the business tables."""
