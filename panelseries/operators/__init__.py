"""DataFrame operators over raw reports, national series and documents."""
