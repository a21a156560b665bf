"""Table readers, text-log scanners and report writers."""
