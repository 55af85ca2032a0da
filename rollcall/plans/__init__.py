"""End-to-end jobs built from the operators: checks, reports and monthly cycles."""
