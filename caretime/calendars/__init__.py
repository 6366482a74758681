"""Parse iCalendar text (RFC 5545) and expand it into occurrences using Spark SQL expressions."""
