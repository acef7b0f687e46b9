"""People data models and the jobs that build them from the operators."""
