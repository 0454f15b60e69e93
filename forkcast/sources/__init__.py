"""Reading source tables and JSON exports, and publishing results."""
