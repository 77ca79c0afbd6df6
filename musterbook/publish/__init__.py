"""Publishing jobs for the overlap report and the dashboard datasets."""
