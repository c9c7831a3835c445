"""Jobs composed from the operators: layer builds, reports and model experiments."""
