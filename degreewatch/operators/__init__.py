"""DataFrame transforms shared by the reports, batch jobs and streams."""
