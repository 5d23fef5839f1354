SELECT * FROM best_of_deliveries
