"""Column-level building blocks shared by the reports: keys, exact rounding, calendars, channels."""
