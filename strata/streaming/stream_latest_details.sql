SELECT * FROM silver_details
