"""Table readers, landed-document parsing and the fetch log."""
