SELECT * FROM listed_exports
