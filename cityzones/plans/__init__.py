"""End-to-end jobs. Each takes a session and the folder holding the tables, and returns a
DataFrame; jobs with side effects (written datasets, streams) say so in their docstring."""
