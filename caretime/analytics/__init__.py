"""Analytics on calendars, agreements and the daily report."""
