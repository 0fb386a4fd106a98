"""Change tracking, conversion and win prediction for opportunities (a person's interest in a program)."""
