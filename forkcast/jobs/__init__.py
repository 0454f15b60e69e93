"""End-to-end batch jobs that start from the site's JSON-lines exports."""
