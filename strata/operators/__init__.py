"""DataFrame operators, grouped by domain: logs, events, cleanse, words, cells, feed, sessions."""
