"""Clean, score and export object detector output."""
