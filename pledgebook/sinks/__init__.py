"""Output sinks: tables with atomic commits, CSV exports and the published report."""
