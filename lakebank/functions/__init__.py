"""Column expressions: typing, coding and formatting rules (scalar.py) and
partition-independent random draws for table synthesis (draws.py)."""
