"""End-to-end jobs composed from the operators, from reading inputs to writing results."""
