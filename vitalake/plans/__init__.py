"""Reports and whole-flow jobs built from the operators."""
