"""Three end-to-end experiments that take labelled trips, save results and record the run."""
