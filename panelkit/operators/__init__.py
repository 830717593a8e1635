"""DataFrame-to-DataFrame operators for daily panels."""
