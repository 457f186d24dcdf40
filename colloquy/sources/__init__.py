"""Table readers, file formats, write modes and the landing layout."""
