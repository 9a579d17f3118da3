"""DataFrame-to-DataFrame operators over parsed access-log requests."""
