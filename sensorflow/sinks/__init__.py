"""Writers: the archive and the feature table."""
