"""Machine learning alternatives to the rule-based logic."""
