"""Jobs and reports built from the operators: the twenty loads, the store jobs, checks and reports."""
