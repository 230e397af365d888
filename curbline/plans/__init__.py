"""The three feed layouts and the jobs that transform them into standard pickup records."""
