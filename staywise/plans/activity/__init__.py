"""Product usage analyses based on the activity log. Each log row represents one session."""
