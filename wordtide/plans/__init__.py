"""The analyses: each builds one lazy DataFrame plan from landed tables."""
