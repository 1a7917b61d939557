"""Plans: the model facade that wires operators together, ready-to-run jobs and publishing."""
