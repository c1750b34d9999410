SELECT * FROM model_inventory
