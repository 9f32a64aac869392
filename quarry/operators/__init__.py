"""DataFrame operators grouped by subject: sales, league, text, geo, hierarchy."""
