"""Writers for topic folders, text lines and document collections."""
