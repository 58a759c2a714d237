"""Models trained on sales history: demand, segmentation, recommendations and lapse (churn) risk."""
