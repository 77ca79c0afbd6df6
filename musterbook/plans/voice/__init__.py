"""Voice activity metrics. Rows record presence at a poll, so results count polls, not minutes."""
