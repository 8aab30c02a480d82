"""DataFrame-to-DataFrame operators: matches, standings, progression, players, market, reports."""
