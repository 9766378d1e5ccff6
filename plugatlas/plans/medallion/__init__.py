"""The core medallion pipeline: registry API, landing zone, bronze, silver and gold."""
