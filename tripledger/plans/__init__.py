"""Report, summary, audit and publishing jobs built from the operators."""
