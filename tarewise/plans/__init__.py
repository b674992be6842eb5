"""End-to-end plans built from the operators: the scale display and its reports."""
